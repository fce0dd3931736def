WITH lean AS (SELECT * FROM lines QUALIFY batch_seq = min(batch_seq) OVER (PARTITION BY component, material)),
tallied AS (
  SELECT component, material, count(DISTINCT source_file) AS lean_files,
         (SELECT count(DISTINCT source_file) FROM lean) AS n
  FROM lean GROUP BY component, material
)
SELECT component, material, file_occurrence AS full_files, lean_files, support AS full_support,
       round_even(lean_files / n * 1e5, 0) / 1e5 AS lean_support,
       (full_support < 0.035::DOUBLE) <> (lean_support < 0.035::DOUBLE) AS label_differs
FROM pairs JOIN tallied USING (component, material)
