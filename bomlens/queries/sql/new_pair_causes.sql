WITH usual AS (
  SELECT component, material AS usual_material, count(DISTINCT source_file) AS usual_files
  FROM lines WHERE NOT incoming GROUP BY component, material
  QUALIFY row_number() OVER (PARTITION BY component ORDER BY usual_files DESC, material) = 1
),
unseen AS (SELECT *, material IN (SELECT material FROM lines WHERE NOT incoming) AS known FROM pairs WHERE is_new)
SELECT component, material,
       CASE WHEN usual_files IS NULL AND NOT known THEN 'both_new' WHEN usual_files IS NULL THEN 'new_component'
            WHEN NOT known THEN 'new_material' ELSE 'new_combination' END AS cause,
       file_occurrence AS incoming_files, usual_material, usual_files
FROM unseen LEFT JOIN usual USING (component)
