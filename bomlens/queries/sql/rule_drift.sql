WITH tried AS (
  SELECT if_component, if_material, then_component, then_material, confidence AS history_confidence,
         count(a.source_file) AS incoming_if, count(b.source_file) AS incoming_both
  FROM history_rules
  LEFT JOIN incoming_baskets a ON a.component = if_component AND a.material = if_material
  LEFT JOIN incoming_baskets b
    ON b.source_file = a.source_file AND b.component = then_component AND b.material = then_material
  GROUP BY ALL
)
SELECT *, incoming_both / nullif(incoming_if, 0) AS incoming_confidence,
       CASE WHEN incoming_if = 0 THEN 'untested' WHEN incoming_confidence >= 0.5 THEN 'holds'
            ELSE 'broken' END AS verdict
FROM tried
