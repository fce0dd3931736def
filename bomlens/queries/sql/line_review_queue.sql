SELECT file_seq, row_seq, source_file, component, material, description, support, status, critical_flag
FROM lines JOIN pairs USING (component, material)
WHERE incoming AND (status <> 'Not Rare' OR critical_flag = 'Critical')
