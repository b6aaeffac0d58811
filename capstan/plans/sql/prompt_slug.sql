SELECT DISTINCT axis, ordinal, value,
       trim(regexp_replace(lower(value), '[^a-z0-9]+', '_', 'g'), '_') AS slug
FROM prompt_parts
