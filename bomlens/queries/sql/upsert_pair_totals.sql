SELECT component, material, count(*) AS total_count, count(DISTINCT source_file) AS file_occurrence,
       first(description ORDER BY incoming, batch_seq, file_seq, row_seq) AS description,
       CASE WHEN bool_and(incoming) THEN 'inserted' WHEN bool_or(incoming) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM lines
GROUP BY ALL
