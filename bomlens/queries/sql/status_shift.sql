WITH tallied AS (
  SELECT component, material, count(DISTINCT source_file) FILTER (NOT incoming) AS files_before,
         count(DISTINCT source_file) AS files_after, (SELECT n FROM all_files) AS n_after,
         (SELECT count(DISTINCT source_file) FROM lines WHERE NOT incoming) AS n_before
  FROM lines GROUP BY component, material
)
SELECT component, material, files_before, files_after,
       round_even(files_before / n_before * 1e5, 0) / 1e5 AS support_before,
       round_even(files_after / n_after * 1e5, 0) / 1e5 AS support_after,
       CASE WHEN support_before >= 0.035::DOUBLE AND support_after < 0.035::DOUBLE THEN 'became_rare'
            WHEN support_before < 0.035::DOUBLE AND support_after >= 0.035::DOUBLE THEN 'became_common'
            ELSE 'none' END AS shift
FROM tallied
WHERE files_before > 0
