WITH materials AS (
  SELECT material, count(DISTINCT source_file) AS file_count,
         count(DISTINCT source_file) FILTER (incoming) AS incoming_files, bool_and(incoming) AS unseen,
         count(DISTINCT component) AS components, count(DISTINCT item_id) AS critical_components,
         (SELECT n FROM all_files) AS n
  FROM lines LEFT JOIN critical ON item_id = component
  GROUP BY material
)
SELECT material, file_count, incoming_files, round_even(file_count / n * 1e5, 0) / 1e5 AS support,
       CASE WHEN unseen THEN 'New' WHEN support < 0.035::DOUBLE THEN 'Rare' ELSE 'Not Rare' END AS status,
       components, critical_components
FROM materials
