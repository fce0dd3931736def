SELECT component, material, description, source_file, source_type, critical_flag,
       file_occurrence, component_total, support, confidence, support_confidence_sum, rarity AS status
FROM sides
WHERE NOT incoming
