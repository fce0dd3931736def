WITH cards AS (
  SELECT source_file, count(*) AS pair_count,
         count(*) FILTER (status = 'New') AS new_pairs, count(*) FILTER (status = 'Rare') AS rare_pairs,
         count(*) FILTER (critical_flag = 'Critical') AS critical_pairs,
         count(*) FILTER (critical_flag = 'Critical' AND status <> 'Not Rare') AS urgent_pairs
  FROM (SELECT DISTINCT source_file, component, material FROM lines WHERE incoming)
  JOIN pairs USING (component, material)
  GROUP BY ALL
)
SELECT *, (new_pairs + rare_pairs) / pair_count AS unusual_share,
       row_number() OVER (ORDER BY urgent_pairs DESC, new_pairs DESC, rare_pairs DESC, source_file) AS review_rank
FROM cards
