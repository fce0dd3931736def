WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY source_file, incoming) AS size
  FROM (SELECT DISTINCT source_file, incoming, component, material FROM lines)
),
compared AS (
  SELECT a.source_file, b.source_file AS closest_file, count(*) AS shared_pairs,
         count(*) / (a.size + b.size - count(*)) AS similarity
  FROM held a JOIN held b USING (component, material)
  WHERE a.incoming AND NOT b.incoming
  GROUP BY a.source_file, b.source_file, a.size, b.size
  HAVING similarity >= 0.5
)
SELECT source_file, size AS pair_count, closest_file, shared_pairs, similarity
FROM (SELECT DISTINCT source_file, size FROM held WHERE incoming)
LEFT JOIN compared USING (source_file)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY similarity DESC, closest_file) = 1
