WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY component, material) AS item_baskets,
         count(DISTINCT source_file) OVER () AS n
  FROM (SELECT DISTINCT source_file, component, material, status FROM pruned JOIN pairs USING (component, material))
)
SELECT a.component AS if_component, a.material AS if_material, a.status AS if_status,
       b.component AS then_component, b.material AS then_material, b.status AS then_status,
       count(*) AS basket_count, count(*) / a.n AS support, count(*) / a.item_baskets AS confidence,
       confidence / (b.item_baskets / a.n) AS lift
FROM held a JOIN held b USING (source_file)
WHERE (a.component, a.material) <> (b.component, b.material)
GROUP BY 1, 2, 3, 4, 5, 6, a.item_baskets, b.item_baskets, a.n
HAVING support > 0.105::DOUBLE AND confidence >= 0.8::DOUBLE
