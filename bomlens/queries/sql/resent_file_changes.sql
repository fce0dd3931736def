WITH held AS (
  SELECT DISTINCT source_file, component, material, incoming FROM lines
  QUALIFY count(DISTINCT incoming) OVER (PARTITION BY source_file) = 2
)
SELECT source_file, component, material, CASE WHEN incoming THEN 'added' ELSE 'removed' END AS change,
       count(DISTINCT incoming) OVER (PARTITION BY source_file, component) = 2 AS is_substitution
FROM held
QUALIFY count(*) OVER (PARTITION BY source_file, component, material) = 1
