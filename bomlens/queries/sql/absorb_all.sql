SELECT batch_seq, source_file, count(*) AS line_count, count(*) FILTER (incoming) AS absorbed_lines,
       count(DISTINCT (component, material)) AS pair_count
FROM lines
GROUP BY ALL
