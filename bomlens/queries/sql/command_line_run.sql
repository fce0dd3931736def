WITH written AS (
  SELECT 'historical_report' AS table_name, is_new, support FROM sides WHERE NOT incoming
  UNION ALL SELECT 'incoming_report', is_new, support FROM sides WHERE incoming
  UNION ALL SELECT 'merged_report', is_new, support FROM sides
  UNION ALL SELECT 'total_count_report', false, support FROM pairs
)
SELECT table_name, count(support) AS row_count, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new AND support < 0.01::DOUBLE) AS rare_rows
FROM unnest(['historical_report', 'incoming_report', 'merged_report', 'total_count_report']) AS t(table_name)
LEFT JOIN written USING (table_name)
GROUP BY ALL
UNION ALL SELECT 'metrics_report', count(*), NULL, NULL FROM pairs
UNION ALL SELECT 'history', count(*), NULL, NULL FROM lines
