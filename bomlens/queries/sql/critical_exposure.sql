WITH listed AS (
  SELECT DISTINCT id.tidy AS item_id,
         coalesce(nullif(regexp_extract(id.tidy, 'KM\p{Nd}+'), ''), head.tidy) AS code
  FROM critical_list
  JOIN normal id ON id.typed = item_id_raw
  JOIN normal head ON head.typed = split_part(item_id_raw, '/', 1)
)
SELECT item_id,
       count(DISTINCT source_file) FILTER (NOT incoming) AS history_files,
       count(DISTINCT source_file) FILTER (incoming) AS incoming_files,
       count(DISTINCT material) AS materials,
       count(DISTINCT material) FILTER (status = 'New') AS new_pairs,
       count(DISTINCT material) FILTER (incoming AND status = 'Rare') AS rare_pairs,
       CASE WHEN count(material) = 0 AND code IN (SELECT component FROM lines) THEN code END AS probable_component
FROM listed
LEFT JOIN (SELECT * FROM lines JOIN pairs USING (component, material)) ON component = item_id
GROUP BY item_id, code
