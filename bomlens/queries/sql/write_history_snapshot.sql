SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY batch_seq, file_seq, row_seq) AS line_no,
       component, material, description
FROM lines JOIN pairs USING (component, material)
WHERE is_new OR NOT incoming
