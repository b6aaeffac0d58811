WITH subj AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'subject' AND value IS NOT NULL)),
     sty AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'style' AND value IS NOT NULL)),
     sett AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'setting' AND value IS NOT NULL)),
     prm AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'prompt' AND value IS NOT NULL)),
     ck AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value::BIGINT AS value
            FROM (SELECT DISTINCT ordinal, value FROM sweep_settings WHERE axis = 'checkpoint')),
     cp AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value
            FROM (SELECT DISTINCT ordinal, value FROM prompt_parts
                  WHERE axis = 'checkpoint_prompt' AND value IS NOT NULL))
SELECT 'matrix' AS kind, (subj.r * (SELECT count(*) FROM sett) + sett.r)::INTEGER AS idx,
       'matrix_subj' || subj.r || '_sett' || sett.r || '_' || substr(replace(sty.value, ' ', '_'), 1, 15) || '.png' AS name
FROM subj CROSS JOIN sett CROSS JOIN (SELECT value FROM sty WHERE r = 0) sty
UNION ALL
SELECT 'combo', ((subj.r * (SELECT count(*) FROM sty) + sty.r) * (SELECT count(*) FROM sett) + sett.r)::INTEGER,
       'all_combo_' || lpad((((subj.r * (SELECT count(*) FROM sty) + sty.r) * (SELECT count(*) FROM sett) + sett.r))::VARCHAR, 3, '0') || '.png'
FROM subj CROSS JOIN sty CROSS JOIN sett
UNION ALL
SELECT 'specific', r, 'specific_' || lpad(r::VARCHAR, 3, '0') || '.png' FROM prm
UNION ALL
SELECT 'checkpoint', (ck.r * (SELECT count(*) FROM cp) + cp.r)::INTEGER,
       'unet_step_' || CASE WHEN length(ck.value::VARCHAR) >= 6 THEN ck.value::VARCHAR
                            ELSE lpad(ck.value::VARCHAR, 6, '0') END
FROM ck CROSS JOIN cp
UNION ALL
SELECT 'sweep', r, trim(regexp_replace(lower(value), '[^a-z0-9]+', '_', 'g'), '_') || '.png' FROM prm
