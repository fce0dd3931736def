SELECT component, material, description, source_file, source_type, critical_flag, is_new,
       file_occurrence, component_total, support, confidence, support_confidence_sum, status
FROM sides
WHERE incoming
