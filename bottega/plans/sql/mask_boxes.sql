-- Padded rectangle over each word being replaced, per language.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
kept AS (
  SELECT w.*, x.lang FROM (SELECT *, unnest(['en', 'fr', 'de', 'es', 'nl']) AS lang FROM words) x
  JOIN words w ON w.image_id = x.image_id AND w.id = x.id AND w.source_pos = x.source_pos AND w.token_pos = x.token_pos
  LEFT JOIN corrected c ON c.image_id = x.image_id AND c.lang = x.lang AND c.id = x.id
  WHERE NOT coalesce(list_contains(list_transform(coalesce(c.protected, []), lambda p: lower(p)), lower(w.text)), false)),
padded AS (
  SELECT k.image_id, k.lang, k.id, k.token_pos, l.ruolo = 'Titolo' AS title,
         list_min(list_transform(k.vertices, lambda v: v.x)) AS x0, list_min(list_transform(k.vertices, lambda v: v.y)) AS y0,
         list_max(list_transform(k.vertices, lambda v: v.x)) AS x1, list_max(list_transform(k.vertices, lambda v: v.y)) AS y1
  FROM kept k LEFT JOIN logical l USING (image_id, id)
  WHERE len(k.vertices) > 0)
SELECT image_id, lang, id, token_pos,
       x0 - CASE WHEN coalesce(title, false) THEN 8 ELSE 6 END AS x0,
       y0 - CASE WHEN coalesce(title, false) THEN 8 ELSE 4 END AS y0,
       x1 + CASE WHEN coalesce(title, false) THEN greatest(15, CAST(trunc((y1 - y0) * 0.30) AS INT)) ELSE 12 END AS x1,
       y1 + CASE WHEN coalesce(title, false) THEN greatest(10, CAST(trunc((y1 - y0) * 0.25) AS INT)) ELSE 4 END AS y1
FROM padded
