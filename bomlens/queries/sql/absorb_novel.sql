SELECT file_seq, row_seq, batch_seq, component, material, description, source_file, source_type
FROM lines JOIN pairs USING (component, material)
WHERE is_new
