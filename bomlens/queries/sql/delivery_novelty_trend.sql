WITH marked AS (
  SELECT *, batch_seq = min(batch_seq) OVER (PARTITION BY source_file) AS new_file,
         batch_seq = min(batch_seq) OVER (PARTITION BY component, material) AS new_pair,
         batch_seq = min(batch_seq) OVER (PARTITION BY component) AS new_component,
         batch_seq = min(batch_seq) OVER (PARTITION BY material) AS new_material
  FROM lines
),
batches AS (
  SELECT batch_seq, received_at::DATE AS received_on, count(*) AS line_count,
         count(DISTINCT source_file) AS files, count(DISTINCT (component, material)) AS pairs,
         count(DISTINCT source_file) FILTER (new_file) AS new_files,
         count(DISTINCT (component, material)) FILTER (new_pair) AS new_pairs,
         count(DISTINCT component) FILTER (new_component) AS new_components,
         count(DISTINCT material) FILTER (new_material) AS new_materials
  FROM marked LEFT JOIN deliveries USING (batch_seq)
  GROUP BY ALL
)
SELECT *, (sum(new_files) OVER (ORDER BY batch_seq))::BIGINT AS total_files,
       (sum(new_pairs) OVER (ORDER BY batch_seq))::BIGINT AS total_pairs
FROM batches
