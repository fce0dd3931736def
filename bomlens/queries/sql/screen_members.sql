SELECT file_seq, batch_seq, string_split(member_path, '/')[-1] AS source_file,
       CASE WHEN NOT ends_with(member_path, '.xlsx') OR contains(member_path, '__MACOSX') THEN 'ignored'
            WHEN headers IS NULL THEN 'unreadable'
            WHEN NOT list_has_all(headers, ['Component', 'kmfg material']) THEN 'missing_columns'
            WHEN n IS NULL THEN 'no_lines'
            ELSE 'accepted' END AS verdict,
       coalesce(list_contains(headers, 'Description / TITLE'), false) AS has_description,
       coalesce(n, 0) AS clean_lines
FROM bom_members
LEFT JOIN (SELECT file_seq, count(*) AS n FROM lines GROUP BY ALL) USING (file_seq)
