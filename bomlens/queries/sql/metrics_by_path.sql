WITH uses AS (
  SELECT DISTINCT component, material, [archive_path, member_path] AS path
  FROM lines JOIN bom_members USING (file_seq)
),
tallied AS (
  SELECT *, (SELECT count(DISTINCT path) FROM uses) AS n
  FROM (SELECT component, material, count(*) AS file_occurrence FROM uses GROUP BY ALL)
  JOIN (SELECT component, count(DISTINCT path) AS component_total FROM uses GROUP BY ALL) USING (component)
)
SELECT component, material, file_occurrence, component_total,
       round_even(file_occurrence / n * 1e5, 0) / 1e5 AS support,
       round_even(file_occurrence / component_total * 1e5, 0) / 1e5 AS confidence,
       round_even((file_occurrence / n + file_occurrence / component_total) * 1e5, 0) / 1e5
         AS support_confidence_sum,
       CASE WHEN support < 0.035::DOUBLE THEN 'Rare' ELSE 'Not Rare' END AS status
FROM tallied
