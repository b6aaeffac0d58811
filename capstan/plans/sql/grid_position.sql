WITH subj AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'subject' AND value IS NOT NULL)),
     sty AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'style' AND value IS NOT NULL)),
     sett AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'setting' AND value IS NOT NULL)),
     prm AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'prompt' AND value IS NOT NULL)),
     combo AS (SELECT ((subj.r * (SELECT count(*) FROM sty) + sty.r) * (SELECT count(*) FROM sett) + sett.r)::INTEGER AS idx
               FROM subj CROSS JOIN sty CROSS JOIN sett)
SELECT 'combo' AS kind, idx, (idx // 5)::INTEGER AS grid_row, (idx % 5)::INTEGER AS grid_col,
       ceil((SELECT count(*) FROM combo) / 5.0)::INTEGER AS grid_rows
FROM combo
UNION ALL
SELECT 'specific', r, (r // 2)::INTEGER, (r % 2)::INTEGER, ceil((SELECT count(*) FROM prm) / 2.0)::INTEGER
FROM prm
