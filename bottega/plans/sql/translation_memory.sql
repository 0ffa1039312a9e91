-- The translation that most approved blocks with the same original use, per language.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
blocks AS (
  SELECT lower(trim(regexp_replace(replace(l.testo, '**', ''), '\s+', ' ', 'g'))) AS source_text, lang, c.testo AS translation,
         lower(trim(regexp_replace(replace(c.testo, '**', ''), '\s+', ' ', 'g'))) AS target
  FROM corrected c JOIN logical l USING (image_id, id) JOIN outcomes o USING (image_id, lang) WHERE o.reason = 'approved'),
used AS (SELECT source_text, lang, translation, count(*) AS n FROM blocks
         WHERE source_text <> '' AND target <> '' AND source_text <> target GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_text, lang ORDER BY n DESC, translation) AS place FROM used)
SELECT source_text, lang, max(translation) FILTER (WHERE place = 1) AS translation, max(n) FILTER (WHERE place = 1) AS uses,
       CAST(sum(n) AS BIGINT) AS blocks, count(*) AS variants
FROM ranked GROUP BY source_text, lang
