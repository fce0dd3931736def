SELECT component, material, description, source_file, source_type, critical_flag,
       file_occurrence, component_total, support, confidence, support_confidence_sum, status,
       CASE WHEN incoming THEN is_new END AS is_new, incoming AS highlight
FROM sides
