WITH common AS (
  SELECT source_file, component, material, file_occurrence, NOT bool_and(incoming) AS in_history
  FROM lines JOIN pairs USING (component, material)
  WHERE rarity = 'Not Rare'
  GROUP BY ALL
),
met AS (
  SELECT a.component AS component_a, a.material AS material_a,
         b.component AS component_b, b.material AS material_b, count(*) AS shared_files,
         a.file_occurrence * b.file_occurrence AS product, NOT bool_or(a.in_history AND b.in_history) AS is_new
  FROM common a JOIN common b USING (source_file)
  WHERE (a.component, a.material) < (b.component, b.material)
  GROUP BY ALL
)
SELECT component_a, material_a, component_b, material_b, shared_files,
       round_even(shared_files / n * 1e5, 0) / 1e5 AS support, shared_files * n / product AS lift, is_new
FROM (SELECT *, (SELECT n FROM all_files) AS n FROM met)
WHERE support < 0.035::DOUBLE
