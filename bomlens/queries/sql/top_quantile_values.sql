SELECT dimension, key_value, line_count, cut
FROM top_values
