SELECT s.itemset, s.item_count, s.basket_count, s.support, count(larger.itemset) = 0 AS is_maximal
FROM itemsets s
LEFT JOIN itemsets larger ON larger.item_count > s.item_count AND list_has_all(larger.items, s.items)
GROUP BY s.items, s.itemset, s.item_count, s.basket_count, s.support
HAVING coalesce(max(larger.basket_count), 0) < s.basket_count
