-- Named subqueries that the other statements build on.
WITH
-- Every text that serves as a key, stripped and upper-cased. DuckDB's upper() doesn't turn ß into SS.
coded AS (
  SELECT *,
         coalesce(nullif(regexp_extract(component_raw, 'KM\p{Nd}+'), ''), split_part(component_raw, '/', 1)) AS code
  FROM bom_lines
  WHERE component_raw IS NOT NULL AND material_raw IS NOT NULL
),
unavailable AS (
  SELECT file_seq, coalesce(nullif(regexp_extract(upper(part), 'KM\p{Nd}+'), ''), split_part(part, '/', 1)) AS code
  FROM (SELECT file_seq, unnest(unavailable_parts) AS part FROM bom_outcomes)
),
normal AS (
  SELECT typed,
         upper(replace(regexp_replace(typed, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
                       'ß', 'SS')) AS tidy
  FROM (SELECT code AS typed FROM coded
        UNION SELECT material_raw FROM coded
        UNION SELECT item_id_raw FROM critical_list
        UNION SELECT split_part(item_id_raw, '/', 1) FROM critical_list
        UNION SELECT code FROM unavailable)
),
-- Rows with both keys, and those of them that are clean lines.
keyed AS (
  SELECT file_seq, row_seq, batch_seq, c.tidy AS component, m.tidy AS material,
         CASE WHEN has_description THEN description_raw ELSE '' END AS description,
         source_file, source_type, source_type = 'To_be_Added' AS incoming, component_raw
  FROM coded JOIN normal c ON c.typed = code JOIN normal m ON m.typed = material_raw
),
lines AS (SELECT * FROM keyed WHERE description IS NOT NULL),
critical AS (SELECT DISTINCT tidy AS item_id FROM critical_list JOIN normal ON typed = item_id_raw),
all_files AS (SELECT count(DISTINCT source_file) AS n FROM lines),
-- The pairs of each order whose shortages were recorded.
ordered AS (
  SELECT DISTINCT batch_seq, file_seq, component, material, delivered_at > due_at AS is_late,
         EXISTS (FROM unavailable u JOIN normal ON typed = u.code
                 WHERE u.file_seq = lines.file_seq AND tidy = component) AS is_short
  FROM lines JOIN bom_outcomes USING (file_seq)
  WHERE unavailable_parts IS NOT NULL
),
-- One row per pair, with its counts, scores and labels.
counted AS (
  SELECT *, file_occurrence / (SELECT n FROM all_files) AS share, file_occurrence / component_total AS part
  FROM (SELECT component, material, count(*) AS total_count, count(DISTINCT source_file) AS file_occurrence,
               bool_and(incoming) AS is_new, bool_or(incoming) AS is_delivered
        FROM lines GROUP BY ALL)
  JOIN (SELECT component, count(DISTINCT source_file) AS component_total FROM lines GROUP BY ALL)
  USING (component)
),
pairs AS (
  SELECT * EXCLUDE (share, part),
         round_even(share * 1e5, 0) / 1e5 AS support,
         round_even(part * 1e5, 0) / 1e5 AS confidence,
         round_even((share + part) * 1e5, 0) / 1e5 AS support_confidence_sum,
         CASE WHEN support < 0.035::DOUBLE THEN 'Rare' ELSE 'Not Rare' END AS rarity,
         CASE WHEN is_new THEN 'New' ELSE rarity END AS status,
         CASE WHEN component IN (SELECT item_id FROM critical) THEN 'Critical' ELSE 'Safe' END AS critical_flag
  FROM counted
),
-- Pairs with their first line on each side, and with their first line and files overall.
sides AS (
  SELECT * FROM lines JOIN pairs USING (component, material)
  QUALIFY row_number() OVER (PARTITION BY component, material, incoming ORDER BY batch_seq, file_seq, row_seq) = 1
),
described AS (
  SELECT * FROM pairs
  JOIN (SELECT component, material, first(description ORDER BY batch_seq, file_seq, row_seq) AS description,
               string_agg(DISTINCT source_file, ', ' ORDER BY source_file) AS source_files
        FROM lines GROUP BY ALL)
  USING (component, material)
),
-- Baskets of both sides, and every two items that share a history basket.
baskets AS (SELECT DISTINCT source_file, component, material FROM keyed WHERE NOT incoming),
incoming_baskets AS (SELECT DISTINCT source_file, component, material FROM keyed WHERE incoming),
all_baskets AS (SELECT count(DISTINCT source_file) AS n FROM baskets),
members AS (SELECT *, count(*) OVER (PARTITION BY component, material) AS item_baskets FROM baskets),
couples AS (
  SELECT a.component AS if_component, a.material AS if_material,
         b.component AS then_component, b.material AS then_material,
         a.item_baskets AS if_baskets, b.item_baskets AS then_baskets, count(*) AS basket_count
  FROM members a JOIN members b USING (source_file)
  WHERE (a.component, a.material) <> (b.component, b.material)
  GROUP BY ALL
),
scored_couples AS (
  SELECT *, basket_count / (SELECT n FROM all_baskets) AS support, basket_count / if_baskets AS confidence,
         confidence / (then_baskets / (SELECT n FROM all_baskets)) AS lift
  FROM couples
),
history_rules AS (SELECT * FROM scored_couples WHERE support >= 0.07::DOUBLE AND confidence >= 0.5::DOUBLE),
-- Frequent sets of history items, each grown by one larger item at a time.
itemsets AS (
  WITH RECURSIVE singles AS (
    SELECT [component, material] AS item, list(source_file) AS files
    FROM baskets GROUP BY ALL HAVING count(*) / (SELECT n FROM all_baskets) >= 0.07::DOUBLE
  ),
  grown AS (
    SELECT [item] AS items, files FROM singles
    UNION ALL
    SELECT list_append(g.items, s.item), list_intersect(g.files, s.files)
    FROM grown g JOIN singles s ON s.item > g.items[-1]
    WHERE len(list_intersect(g.files, s.files)) / (SELECT n FROM all_baskets) >= 0.07::DOUBLE
  )
  SELECT items, array_to_string(list_sort([item[1] || '__' || item[2] FOR item IN items]), ' | ') AS itemset,
         len(items)::INT AS item_count, len(files) AS basket_count,
         len(files) / (SELECT n FROM all_baskets) AS support
  FROM grown
),
-- The busiest values, the lines they leave, and the rules of the two files that keep most lines.
frequencies AS (
  SELECT 'component' AS dimension, component AS key_value, count(*) AS line_count FROM lines GROUP BY ALL
  UNION ALL SELECT 'material', material, count(*) FROM lines GROUP BY ALL
  UNION ALL SELECT 'source_file', source_file, count(*) FROM lines GROUP BY ALL
),
top_values AS (
  SELECT * FROM frequencies
  JOIN (SELECT dimension, quantile_cont(line_count, 0.9) AS cut FROM frequencies GROUP BY ALL) USING (dimension)
  WHERE line_count >= cut - 1e-9
),
busy AS (
  SELECT * FROM lines
  WHERE component IN (SELECT key_value FROM top_values WHERE dimension = 'component')
    AND material IN (SELECT key_value FROM top_values WHERE dimension = 'material')
    AND source_file IN (SELECT key_value FROM top_values WHERE dimension = 'source_file')
),
pruned AS (
  SELECT * FROM busy
  QUALIFY count(*) OVER (PARTITION BY component, material)
          >= 0.035::DOUBLE * 3 * (SELECT count(DISTINCT source_file) FROM busy)
),
two_files AS (
  SELECT * FROM busy
  WHERE source_file IN (SELECT source_file FROM busy GROUP BY source_file ORDER BY count(*) DESC, 1 LIMIT 2)
),
two_file_rules AS (
  WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY component, material) AS item_baskets,
           count(DISTINCT source_file) OVER () AS n
    FROM (SELECT DISTINCT source_file, component, material FROM two_files)
  )
  SELECT a.component AS if_component, b.component AS then_component, b.material AS then_material,
         count(*) / a.n AS support, count(*) / a.item_baskets AS confidence,
         confidence / (b.item_baskets / a.n) AS lift
  FROM held a JOIN held b USING (source_file)
  WHERE (a.component, a.material) <> (b.component, b.material)
  GROUP BY a.component, a.material, b.component, b.material, a.item_baskets, b.item_baskets, a.n
  HAVING support > 0.105::DOUBLE AND confidence >= 0.8::DOUBLE
)
