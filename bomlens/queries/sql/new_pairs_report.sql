SELECT component, material, file_occurrence, support, confidence, source_files, description,
       critical_flag, status
FROM described
WHERE is_new
