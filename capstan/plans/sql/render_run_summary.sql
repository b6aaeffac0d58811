WITH versions AS (SELECT DISTINCT path, modification_time FROM render_outputs),
     per_path AS (SELECT path, count(*) AS versions, min(modification_time) AS first_write,
                         max(modification_time) AS last_write FROM versions GROUP BY path),
     latest AS (SELECT path, arg_max(length, modification_time) AS length FROM render_outputs GROUP BY path)
SELECT regexp_extract(p.path, '^(runs/[^/]+)/', 1) AS run, count(*) AS files,
       sum(p.versions)::BIGINT AS versions, count(*) FILTER (WHERE p.versions > 1) AS rewritten,
       count(*) FILTER (WHERE l.length = 0) AS empty_files,
       min(p.first_write) AS first_write, max(p.last_write) AS last_write
FROM per_path p JOIN latest l USING (path)
GROUP BY 1
