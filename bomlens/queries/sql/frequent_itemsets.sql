SELECT itemset, item_count, basket_count, support
FROM itemsets
