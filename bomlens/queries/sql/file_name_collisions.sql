WITH contents AS (
  SELECT source_file, file_seq, list_sort(list(DISTINCT [component, material])) AS content
  FROM lines GROUP BY ALL
)
SELECT source_file, workbooks, count(DISTINCT batch_seq) AS batches, versions,
       count(DISTINCT incoming) = 2 AS on_both_sides
FROM lines
JOIN (SELECT source_file, count(*) AS workbooks, count(DISTINCT content) AS versions FROM contents GROUP BY ALL)
USING (source_file)
WHERE workbooks > 1
GROUP BY ALL
