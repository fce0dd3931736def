WITH used AS (
  SELECT unnest(list_distinct(headers)) AS header,
         NOT list_has_all(headers, ['Component', 'kmfg material']) AS skipped
  FROM bom_members
  WHERE ends_with(member_path, '.xlsx') AND NOT contains(member_path, '__MACOSX')
)
SELECT header, count(*) AS workbooks, count(*) FILTER (skipped) AS skipped_workbooks, min(known) AS resembles
FROM used
LEFT JOIN unnest(['Component', 'kmfg material', 'Description / TITLE']) AS t(known)
  ON upper(replace(known, ' ', '')) = upper(replace(header, ' ', '')) AND known <> header
GROUP BY ALL
