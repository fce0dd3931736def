SELECT if_component AS component, then_material AS material, support, confidence, lift
FROM history_rules
