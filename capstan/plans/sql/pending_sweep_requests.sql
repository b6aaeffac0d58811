WITH prm AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM prompt_parts WHERE axis = 'prompt' AND value IS NOT NULL)),
     stp AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value::INTEGER AS value FROM (SELECT DISTINCT ordinal, value FROM sweep_settings WHERE axis = 'steps')),
     gui AS (SELECT (row_number() OVER (ORDER BY ordinal) - 1)::INTEGER AS r, value FROM (SELECT DISTINCT ordinal, value FROM sweep_settings WHERE axis = 'guidance')),
     requests AS (
       SELECT ((prm.r * (SELECT count(*) FROM stp) + stp.r) * (SELECT count(*) FROM gui) + gui.r)::BIGINT AS request_id,
              prm.value AS prompt, trim(regexp_replace(lower(prm.value), '[^a-z0-9]+', '_', 'g'), '_') AS slug,
              stp.value AS steps, gui.value AS guidance
       FROM prm CROSS JOIN stp CROSS JOIN gui),
     latest AS (SELECT path, arg_max(length, modification_time) AS length FROM render_outputs GROUP BY path),
     runs AS (SELECT regexp_extract(path, '^(runs/[^/]+)/', 1) AS run,
                     max(CASE WHEN split_part(path, '/', 3) = 'sweep' THEN modification_time END) AS sweep_written,
                     max(modification_time) AS written
              FROM render_outputs GROUP BY 1),
     chosen AS (SELECT run FROM runs ORDER BY sweep_written DESC NULLS LAST, written DESC, run DESC LIMIT 1),
     expected AS (SELECT r.*, (SELECT run FROM chosen) || '/sweep/steps_' || r.steps::VARCHAR || '/guidance_'
                             || printf('%.1f', r.guidance) || '/' || r.slug || '.png' AS expected_path
                  FROM requests r)
SELECT e.request_id, e.prompt, e.slug, e.steps, e.guidance, e.expected_path
FROM expected e LEFT JOIN latest l ON l.path = e.expected_path
WHERE l.path IS NULL OR l.length = 0
