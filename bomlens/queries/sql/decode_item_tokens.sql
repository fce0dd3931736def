SELECT component, material, status, component || '__' || material || '__' || status AS token,
       nullif(regexp_extract(token, '^([^_]+)__', 1), '') AS decoded_component,
       nullif(regexp_extract(token, '__([^_]+)__([^_]+)$', 1), '') AS decoded_material,
       nullif(regexp_extract(token, '__([^_]+)__([^_]+)$', 2), '') AS decoded_status,
       coalesce(decoded_component = component AND decoded_material = material AND decoded_status = status,
                false) AS is_lossless
FROM pairs
