SELECT if_component AS component, then_material AS material, p.status, r.support, r.confidence, r.lift
FROM two_file_rules r
JOIN pairs p ON p.component = then_component AND p.material = then_material
