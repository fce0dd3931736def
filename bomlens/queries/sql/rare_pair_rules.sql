SELECT if_component, if_material, then_component, then_material, basket_count, confidence, lift
FROM scored_couples
WHERE greatest(if_baskets, then_baskets) / (SELECT n FROM all_baskets) < 0.035::DOUBLE
  AND basket_count >= 3 AND confidence >= 0.8::DOUBLE
