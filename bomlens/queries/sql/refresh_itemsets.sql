WITH RECURSIVE totals AS (
  SELECT count(DISTINCT source_file) FILTER (NOT incoming) AS n_before, count(DISTINCT source_file) AS n_after
  FROM keyed
),
singles AS (
  SELECT [component, material] AS item, list(DISTINCT source_file) AS files_after,
         coalesce(list(DISTINCT source_file) FILTER (NOT incoming), []) AS files_before,
         (SELECT greatest(n_before, 1) FROM totals) AS n_before, (SELECT n_after FROM totals) AS n_after
  FROM keyed GROUP BY component, material
),
frequent AS (
  SELECT * FROM singles WHERE greatest(len(files_before) / n_before, len(files_after) / n_after) >= 0.07::DOUBLE
),
grown AS (
  SELECT [item] AS items, files_before, files_after, n_before, n_after FROM frequent
  UNION ALL
  SELECT list_append(g.items, f.item), list_intersect(g.files_before, f.files_before) AS both_before,
         list_intersect(g.files_after, f.files_after) AS both_after, g.n_before, g.n_after
  FROM grown g JOIN frequent f ON f.item > g.items[-1]
  WHERE greatest(len(both_before) / g.n_before, len(both_after) / g.n_after) >= 0.07::DOUBLE
)
SELECT array_to_string(list_sort([item[1] || '__' || item[2] FOR item IN items]), ' | ') AS itemset,
       len(files_before) AS count_before, len(files_after) AS count_after,
       CASE WHEN count_before / n_before < 0.07::DOUBLE THEN 'entered'
            WHEN count_after / n_after < 0.07::DOUBLE THEN 'left' ELSE 'stayed' END AS change
FROM grown
