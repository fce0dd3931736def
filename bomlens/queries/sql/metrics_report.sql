SELECT component, material, file_occurrence, component_total, support, confidence, support_confidence_sum
FROM pairs
