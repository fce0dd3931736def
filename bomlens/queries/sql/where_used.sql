SELECT component, material, source_file, count(*) AS line_count,
       min(batch_seq) AS first_batch, max(batch_seq) AS last_batch, bool_or(incoming) AS in_delivery
FROM lines
GROUP BY ALL
