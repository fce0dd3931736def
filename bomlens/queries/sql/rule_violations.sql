SELECT b.source_file, if_component, if_material, then_component, then_material, confidence,
       min(other.material) AS found_material
FROM history_rules
JOIN incoming_baskets b ON b.component = if_component AND b.material = if_material
LEFT JOIN incoming_baskets other ON other.source_file = b.source_file AND other.component = then_component
WHERE confidence >= 0.8::DOUBLE
GROUP BY ALL
HAVING count(*) FILTER (other.material = then_material) = 0
