WITH subj AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'subject' AND value IS NOT NULL)),
     sty AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'style' AND value IS NOT NULL)),
     sett AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'setting' AND value IS NOT NULL))
SELECT (subj.r * (SELECT count(*) FROM sett) + sett.r)::INTEGER AS idx, subj.r AS subj, sett.r AS sett,
       subj.value || ' ' || sty.value || ' ' || sett.value AS prompt, 150 AS steps, 7.5::DOUBLE AS guidance
FROM subj CROSS JOIN sett CROSS JOIN (SELECT value FROM sty WHERE r = 0) sty
