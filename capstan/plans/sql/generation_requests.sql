WITH prm AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'prompt' AND value IS NOT NULL)),
     stp AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value::INTEGER AS value FROM (SELECT DISTINCT ordinal, value FROM sweep_settings WHERE axis = 'steps')),
     gui AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM sweep_settings WHERE axis = 'guidance'))
SELECT ((prm.r * (SELECT count(*) FROM stp) + stp.r) * (SELECT count(*) FROM gui) + gui.r)::BIGINT AS request_id,
       prm.value AS prompt, trim(regexp_replace(lower(prm.value), '[^a-z0-9]+', '_', 'g'), '_') AS slug,
       stp.value AS steps, gui.value AS guidance, stp.r AS grid_row, gui.r AS grid_col
FROM prm CROSS JOIN stp CROSS JOIN gui
