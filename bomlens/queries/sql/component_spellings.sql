WITH spelled AS (
  SELECT component, sum(n)::BIGINT AS line_count, count(*) AS spellings,
         first(component_raw ORDER BY n DESC, component_raw) AS top_spelling
  FROM (SELECT component, component_raw, count(*) AS n FROM lines GROUP BY ALL)
  GROUP BY ALL
)
SELECT s.*, origin.component AS split_from
FROM spelled s
LEFT JOIN spelled origin
  ON origin.component = nullif(nullif(regexp_extract(s.component, 'KM\p{Nd}+'), ''), s.component)
