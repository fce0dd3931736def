SELECT component, material, file_occurrence, support, confidence, source_files, description,
       critical_flag, status, is_new AS highlight
FROM described
