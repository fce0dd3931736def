WITH seen AS (
  SELECT b.batch_seq, l.batch_seq AS line_batch, component, material, source_file
  FROM (SELECT DISTINCT batch_seq FROM lines WHERE batch_seq > (SELECT min(batch_seq) FROM bom_lines)) b
  JOIN lines l ON l.batch_seq <= b.batch_seq
),
on_arrival AS (
  SELECT batch_seq, component, material,
         CASE WHEN min(line_batch) = batch_seq THEN 'New'
              WHEN round_even(count(DISTINCT source_file) / n * 1e5, 0) / 1e5 < 0.035::DOUBLE THEN 'Rare'
              ELSE 'Not Rare' END AS status,
         CASE WHEN component IN (SELECT item_id FROM critical) THEN 'Critical' ELSE 'Safe' END AS critical_flag
  FROM seen JOIN (SELECT batch_seq, count(DISTINCT source_file) AS n FROM seen GROUP BY ALL) USING (batch_seq)
  GROUP BY batch_seq, component, material, n
)
SELECT *, short_uses / uses AS shortage_rate,
       short_uses / nullif(sum(short_uses) OVER (PARTITION BY batch_seq), 0) AS shortage_share
FROM (
  SELECT batch_seq, status, critical_flag, count(*) AS uses, count(*) FILTER (is_short) AS short_uses
  FROM ordered JOIN on_arrival USING (batch_seq, component, material)
  GROUP BY ALL
)
