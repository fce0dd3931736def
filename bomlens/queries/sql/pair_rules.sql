SELECT if_component, if_material, then_component, then_material, basket_count, support, confidence, lift
FROM history_rules
