WITH usual AS (
  SELECT component, material AS usual_material
  FROM lines WHERE NOT incoming GROUP BY component, material
  QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(DISTINCT source_file) DESC, material) = 1
)
SELECT usual_material, material AS new_material, count(DISTINCT component) AS components,
       count(DISTINCT component) FILTER (critical_flag = 'Critical') AS critical_components,
       count(DISTINCT source_file) AS incoming_files
FROM lines JOIN pairs USING (component, material) JOIN usual USING (component)
WHERE is_new
GROUP BY ALL
