SELECT row_number() OVER (ORDER BY incoming, batch_seq, file_seq, row_seq) AS line_no,
       component, material, description, source_file, source_type, incoming AS highlight
FROM lines
