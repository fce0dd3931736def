WITH model AS (
  SELECT x.items, [item FOR item IN s.items IF NOT list_contains(x.items, item)][1] AS implied,
         s.basket_count / x.basket_count AS confidence
  FROM itemsets s JOIN itemsets x ON x.item_count = s.item_count - 1 AND list_has_all(s.items, x.items)
  WHERE confidence >= 0.5::DOUBLE
)
SELECT source_file, implied[1] AS component, implied[2] AS material,
       count(*) AS rule_count, max(confidence) AS best_confidence
FROM (SELECT source_file, list([component, material]) AS basket FROM incoming_baskets GROUP BY ALL)
JOIN model ON list_has_all(basket, items) AND NOT list_contains(basket, implied)
GROUP BY ALL
