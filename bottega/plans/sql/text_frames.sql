-- Text frame per block: widened by role, placed by alignment, kept inside a 30-pixel margin.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
shifted AS (
  SELECT b.image_id, x.lang, b.id,
         b.x + CAST(trunc(s.image_width * coalesce(c.offset_x_pct, 0.0)) AS INT) AS x,
         b.y + CAST(trunc(s.image_height * coalesce(c.offset_y_pct, 0.0)) AS INT) AS y,
         CASE WHEN CAST(trunc(s.image_width * coalesce(c.offset_x_pct, 0.0)) AS INT) > 0
              THEN b.width - CAST(trunc(s.image_width * coalesce(c.offset_x_pct, 0.0)) AS INT) ELSE b.width END AS width,
         b.height
  FROM (SELECT image_id, id, unnest(['en', 'fr', 'de', 'es', 'nl']) AS lang FROM boxes) x
  JOIN boxes b ON b.image_id = x.image_id AND b.id = x.id
  JOIN sizes s ON s.image_id = b.image_id
  LEFT JOIN corrected c ON c.image_id = b.image_id AND c.lang = x.lang AND c.id = b.id),
framed AS (
  SELECT f.image_id, f.lang, f.id, a.alignment, s.image_width, CAST(f.y AS DOUBLE) AS y,
         f.width * CASE l.ruolo WHEN 'Titolo' THEN 1.50 WHEN 'Callout' THEN 1.15 WHEN 'Paragrafo' THEN 1.02 ELSE 1.10 END AS w,
         f.height * CASE WHEN l.ruolo = 'Titolo' THEN 1.30 ELSE 1.25 END AS max_height,
         f.x - CASE a.alignment
                 WHEN 'centro' THEN (f.width * CASE l.ruolo WHEN 'Titolo' THEN 1.50 WHEN 'Callout' THEN 1.15 WHEN 'Paragrafo' THEN 1.02 ELSE 1.10 END - f.width) / 2
                 WHEN 'destra' THEN (f.width * CASE l.ruolo WHEN 'Titolo' THEN 1.50 WHEN 'Callout' THEN 1.15 WHEN 'Paragrafo' THEN 1.02 ELSE 1.10 END - f.width)
                 ELSE 0 END AS l0
  FROM shifted f
  LEFT JOIN alignment a USING (image_id, id)
  LEFT JOIN logical l USING (image_id, id)
  JOIN sizes s USING (image_id))
SELECT image_id, lang, id,
       CAST(CASE WHEN alignment IN ('centro', 'destra') AND l0 < 30 THEN 30 ELSE l0 END AS DOUBLE) AS x,
       y,
       CAST(CASE WHEN alignment = 'centro' AND l0 < 30 THEN w - 2 * (30 - l0)
                 WHEN alignment = 'destra' AND l0 < 30 THEN l0 + w - 30
                 WHEN alignment IS NULL OR alignment NOT IN ('centro', 'destra') THEN least(w, image_width - 30 - l0)
                 ELSE w END AS DOUBLE) AS width,
       CAST(max_height AS DOUBLE) AS max_height
FROM framed
