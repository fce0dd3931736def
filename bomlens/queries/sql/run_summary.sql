SELECT 'history_lines' AS stage, count(*) AS n FROM lines WHERE NOT incoming
UNION ALL SELECT 'incoming_lines', count(*) FROM lines WHERE incoming
UNION ALL SELECT 'combined_lines', count(*) FROM lines
UNION ALL SELECT 'files', n FROM all_files
UNION ALL SELECT 'pairs', count(*) FROM pairs
UNION ALL SELECT 'critical_ids', count(*) FROM critical
UNION ALL SELECT 'top_components', count(*) FROM top_values WHERE dimension = 'component'
UNION ALL SELECT 'top_materials', count(*) FROM top_values WHERE dimension = 'material'
UNION ALL SELECT 'top_files', count(*) FROM top_values WHERE dimension = 'source_file'
UNION ALL SELECT 'pruned_lines', count(*) FROM two_files
UNION ALL SELECT 'pruned_items', count(DISTINCT (component, material)) FROM two_files
UNION ALL SELECT 'rules', count(*) FROM two_file_rules
