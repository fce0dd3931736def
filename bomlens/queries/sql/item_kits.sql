WITH RECURSIVE linked AS (
  SELECT [if_component, if_material] AS item, [then_component, then_material] AS other
  FROM couples
  WHERE basket_count >= 3 AND basket_count / greatest(if_baskets, then_baskets) >= 0.8::DOUBLE
),
reached AS (
  SELECT item, other FROM linked
  UNION
  SELECT r.item, l.other FROM reached r JOIN linked l ON l.item = r.other
)
SELECT item[1] AS component, item[2] AS material, kit[1] AS kit_component, kit[2] AS kit_material,
       kit_size, links
FROM (SELECT item, min(other) AS kit, count(*) AS kit_size FROM reached GROUP BY ALL)
JOIN (SELECT item, count(*) AS links FROM linked GROUP BY ALL) USING (item)
