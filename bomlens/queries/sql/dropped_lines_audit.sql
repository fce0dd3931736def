WITH given AS (
  SELECT batch_seq, source_file, count(*) AS raw_lines,
         count(*) FILTER (component_raw IS NULL) AS no_component,
         count(component_raw) FILTER (material_raw IS NULL) AS no_material,
         count(component_raw || material_raw) FILTER (has_description AND description_raw IS NULL)
           AS no_description
  FROM bom_lines GROUP BY ALL
),
kept AS (
  SELECT batch_seq, source_file, count(*) AS n, count(*) FILTER (component = '' OR material = '') AS blank,
         count(DISTINCT (component, material)) AS different
  FROM lines GROUP BY ALL
)
SELECT given.*, coalesce(n, 0) AS kept_lines, coalesce(blank, 0) AS blank_key_lines,
       coalesce(n - different, 0) AS repeated_lines
FROM given LEFT JOIN kept USING (batch_seq, source_file)
