SELECT file_seq, row_seq, source_file, component, material, status
FROM pruned JOIN pairs USING (component, material)
