WITH unfilled AS (
  SELECT typed,
         regexp_replace(regexp_replace(
           regexp_replace(regexp_replace(typed, '\p{Cf}', '', 'g'), '[\pZ\p{Cc}_-]+', '-', 'g'),
           '(^|\P{Nd})-', '\1', 'g'), '-(\P{Nd}|$)', '\1', 'g') AS plain
  FROM (SELECT component AS typed FROM pairs UNION SELECT material FROM pairs)
),
loose AS (
  SELECT pairs.*, history_files,
         coalesce(nullif(regexp_extract(component, 'KM\p{Nd}+'), ''), c.plain) AS loose_component,
         replace(m.plain, ',', '.') AS loose_material
  FROM pairs JOIN unfilled c ON c.typed = component JOIN unfilled m ON m.typed = material
  JOIN (SELECT component, material, count(DISTINCT source_file) FILTER (NOT incoming) AS history_files
        FROM lines GROUP BY ALL)
  USING (component, material)
)
SELECT n.component, n.material, n.file_occurrence AS incoming_files,
       k.component AS known_component, k.material AS known_material, k.history_files AS known_files
FROM loose n JOIN loose k USING (loose_component, loose_material)
WHERE n.is_new AND NOT k.is_new
QUALIFY row_number() OVER (PARTITION BY n.component, n.material
                           ORDER BY k.history_files DESC, k.component, k.material) = 1
