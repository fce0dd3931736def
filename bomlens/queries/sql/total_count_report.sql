SELECT component, material, total_count, description, critical_flag,
       file_occurrence, component_total, support, confidence, support_confidence_sum, rarity AS status
FROM described
