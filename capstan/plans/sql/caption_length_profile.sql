WITH captions AS (
  SELECT DISTINCT 'nested' AS layout, caption_id, sentences.raw AS caption FROM caption_records
  UNION ALL
  SELECT DISTINCT 'list', caption_id, sentences_raw[1] FROM caption_lists),
counted AS (
  SELECT layout, length(caption) AS characters,
         len(regexp_extract_all(caption, '[\pL\pN]+')) AS tokens
  FROM captions WHERE caption IS NOT NULL),
lengths AS (
  SELECT layout, 'characters' AS unit, characters AS n, tokens FROM counted
  UNION ALL
  SELECT layout, 'tokens', tokens, tokens FROM counted)
SELECT layout, unit, count(*) AS captions, min(n), quantile_disc(n, 0.25), quantile_disc(n, 0.5),
       quantile_disc(n, 0.75), quantile_disc(n, 0.95), quantile_disc(n, 0.99), max(n), avg(n),
       count(*) FILTER (tokens > 75) AS long_captions
FROM lengths GROUP BY layout, unit
