-- Block boxes moved by the corrected offsets; a move right also narrows the box.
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
done AS (SELECT 1)
SELECT * FROM shifted
