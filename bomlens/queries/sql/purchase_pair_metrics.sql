WITH bought AS (
  SELECT DISTINCT l_orderkey, l_partkey, l_suppkey
  FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
),
tallied AS (
  SELECT *, (SELECT count(DISTINCT l_orderkey) FROM bought) AS n
  FROM (SELECT l_partkey, l_suppkey, count(*) AS order_count FROM bought GROUP BY ALL)
  JOIN (SELECT l_partkey, count(DISTINCT l_orderkey) AS part_total FROM bought GROUP BY ALL) USING (l_partkey)
)
SELECT l_partkey, l_suppkey, order_count, part_total,
       round_even(order_count / n * 1e5, 0) / 1e5 AS support,
       round_even(order_count / part_total * 1e5, 0) / 1e5 AS confidence,
       round_even((order_count / n + order_count / part_total) * 1e5, 0) / 1e5 AS support_confidence_sum
FROM tallied
