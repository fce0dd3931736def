SELECT *, row_number() OVER (ORDER BY late_orders DESC, shortage_rate DESC, component) AS candidate_rank
FROM (
  SELECT component, count(DISTINCT file_seq) AS order_count,
         count(DISTINCT file_seq) FILTER (is_short) AS short_orders,
         count(DISTINCT file_seq) FILTER (is_short AND is_late) AS late_orders,
         short_orders / order_count AS shortage_rate
  FROM ordered
  WHERE component NOT IN (SELECT item_id FROM critical)
  GROUP BY component
  HAVING short_orders > 0
)
