WITH latest AS (SELECT path, max(modification_time) AS written,
                       arg_max(length, modification_time) AS length
                FROM render_outputs GROUP BY path),
     parts AS (SELECT *, split_part(path, '/', 3) AS kind FROM latest)
SELECT path, nullif(regexp_extract(path, '^(runs/[^/]+)/', 1), '') AS run, kind,
       CASE WHEN kind = 'sweep' THEN nullif(regexp_extract(path, '/sweep/steps_([0-9]+)/', 1), '')::INTEGER END AS steps,
       CASE WHEN kind = 'sweep' THEN nullif(regexp_extract(path, '/guidance_([0-9]+(\.[0-9]+)?)/', 1), '')::DOUBLE END AS guidance,
       CASE WHEN kind = 'checkpoints' THEN nullif(regexp_extract(path, '/unet_step_([0-9]+)/', 1), '')::BIGINT END AS checkpoint,
       CASE WHEN kind IN ('sweep', 'checkpoints') THEN regexp_extract(path, '/([^/]*)\.png$', 1) END AS slug,
       CASE WHEN kind = 'matrix' THEN nullif(regexp_extract(path, '/matrix_subj([0-9]+)_', 1), '')::INTEGER END AS subj,
       CASE WHEN kind = 'matrix' THEN nullif(regexp_extract(path, '/matrix_subj[0-9]+_sett([0-9]+)_', 1), '')::INTEGER END AS sett,
       CASE WHEN kind = 'combos' THEN nullif(regexp_extract(path, '/all_combo_([0-9]+)\.png$', 1), '')::INTEGER END AS combo_index,
       written, length = 0 AS empty
FROM parts
