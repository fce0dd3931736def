SELECT row_number() OVER (ORDER BY support_confidence_sum DESC, component, material) AS priority_rank,
       component, material, file_occurrence, support, confidence, support_confidence_sum
FROM pairs
