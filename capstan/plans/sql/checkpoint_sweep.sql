WITH ck AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value::BIGINT AS value
            FROM (SELECT DISTINCT ordinal, value FROM sweep_settings WHERE axis = 'checkpoint')),
     cp AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value
            FROM (SELECT DISTINCT ordinal, value FROM prompt_parts
                  WHERE axis = 'checkpoint_prompt' AND value IS NOT NULL))
SELECT (ck.r * (SELECT count(*) FROM cp) + cp.r)::INTEGER AS idx, ck.r AS checkpoint_rank,
       cp.r AS prompt_rank, ck.value AS checkpoint, cp.value AS prompt, 32 AS steps,
       7.5::DOUBLE AS guidance,
       'unet_step_' || CASE WHEN length(ck.value::VARCHAR) >= 6 THEN ck.value::VARCHAR
                            ELSE lpad(ck.value::VARCHAR, 6, '0') END AS model_dir
FROM ck CROSS JOIN cp
