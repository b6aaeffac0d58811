WITH prm AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'prompt' AND value IS NOT NULL))
SELECT r AS idx, value AS prompt, 50 AS steps, 7.5::DOUBLE AS guidance,
       'specific_' || lpad(r::VARCHAR, 3, '0') || '.png' AS file_name,
       (r // 2)::INTEGER AS grid_row, (r % 2)::INTEGER AS grid_col
FROM prm
