SELECT x.itemset AS antecedent, y.itemset AS consequent, s.basket_count, s.support,
       s.basket_count / x.basket_count AS confidence, confidence / y.support AS lift
FROM itemsets s
JOIN itemsets x ON x.item_count < s.item_count AND list_has_all(s.items, x.items)
JOIN itemsets y ON y.items = [item FOR item IN s.items IF NOT list_contains(x.items, item)]
WHERE confidence >= 0.5::DOUBLE
