WITH placed AS (
  SELECT DISTINCT component, material, batch_seq, dense_rank() OVER (ORDER BY batch_seq) AS place FROM lines
)
SELECT component, material, min(batch_seq) AS first_batch, max(batch_seq) AS last_batch,
       count(*) AS batches_seen, coalesce(max(gap), 0) AS longest_gap,
       (SELECT max(place) FROM placed) - max(place) AS idle_batches
FROM (SELECT *, place - lag(place) OVER (PARTITION BY component, material ORDER BY place) - 1 AS gap FROM placed)
GROUP BY component, material
