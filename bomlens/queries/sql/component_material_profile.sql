WITH components AS (
  SELECT component, component_total, bool_and(is_new) AS unseen, count(*) AS materials,
         first(material ORDER BY file_occurrence DESC, material) AS top_material,
         max(confidence) AS top_confidence,
         round_even(component_total / (SELECT n FROM all_files) * 1e5, 0) / 1e5 AS share
  FROM pairs GROUP BY component, component_total
)
SELECT component, component_total, share AS support,
       CASE WHEN unseen THEN 'New' WHEN share < 0.035::DOUBLE THEN 'Rare' ELSE 'Not Rare' END AS status,
       materials, top_material, top_confidence
FROM components
