SELECT step, threshold::DOUBLE AS threshold, count(DISTINCT pair) AS rare_pairs,
       count(DISTINCT pair) FILTER (incoming) AS incoming_pairs, count(*) FILTER (incoming) AS incoming_lines,
       count(DISTINCT source_file) FILTER (incoming) AS incoming_files
FROM (VALUES (1, 0.0001), (2, 0.001), (3, 0.005), (4, 0.01), (5, 0.035), (6, 0.07), (7, 0.1)) AS t(step, threshold)
LEFT JOIN (SELECT [component, material] AS pair, incoming, source_file, support
           FROM lines JOIN pairs USING (component, material) WHERE NOT is_new)
  ON support < threshold::DOUBLE
GROUP BY ALL
