SELECT source_file, sum(n)::BIGINT AS line_count, count(*) AS item_count,
       string_agg(component || '__' || material, ' | ' ORDER BY component || '__' || material) AS basket
FROM (SELECT source_file, component, material, count(*) AS n FROM keyed WHERE NOT incoming GROUP BY ALL)
GROUP BY ALL
