-- OCR words of each logical block (first page), and block boxes from their pixel vertices.
token_pixels AS (
  SELECT image_id, page, t.token_pos AS token_pos, nullif(regexp_replace(coalesce(array_to_string(list_transform(t.segments, lambda s: substr(text, coalesce(s.start, 0) + 1, greatest(coalesce(s."end", length(text)) - coalesce(s.start, 0), 0))), ''), ''), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS text, t.bold AS bold,
         list_transform(coalesce(t.vertices, []), lambda v: {'x': CAST(trunc(v.x * width) AS INT),
                                                             'y': CAST(trunc(v.y * height) AS INT)}) AS vertices,
         t.colour.r AS r, t.colour.g AS g, t.colour.b AS b
  FROM page_tokens),
sources AS (
  SELECT image_id, id, CAST(generate_subscripts(src, 1) - 1 AS INT) AS source_pos, unnest(src) AS block_id
  FROM (SELECT image_id, id,
               CASE WHEN len(ids_originali) > 0 THEN ids_originali
                    WHEN id_blocco IS NOT NULL THEN [id_blocco] ELSE [] END AS src FROM logical)),
words AS (
  SELECT s.image_id, s.id, s.source_pos, m.token_pos, p.text, p.bold, p.vertices, p.r, p.g, p.b
  FROM sources s
  JOIN membership m ON m.image_id = s.image_id AND m.page = 1 AND m.block_id = s.block_id
  JOIN token_pixels p ON p.image_id = s.image_id AND p.page = 1 AND p.token_pos = m.token_pos),
word_points AS (SELECT image_id, id, unnest(vertices) AS v FROM words),
boxes AS (
  SELECT q.image_id, q.id, q.x0 AS x, q.y0 AS y, q.x1 - q.x0 AS width, q.y1 - q.y0 AS height, c.r, c.g, c.b
  FROM (SELECT image_id, id, min(v.x) AS x0, min(v.y) AS y0, max(v.x) AS x1, max(v.y) AS y1
        FROM word_points GROUP BY image_id, id) q
  JOIN (SELECT image_id, id, arg_min(r, (source_pos, token_pos)) AS r, arg_min(g, (source_pos, token_pos)) AS g,
               arg_min(b, (source_pos, token_pos)) AS b
        FROM words GROUP BY image_id, id) c USING (image_id, id)),
sizes AS (SELECT image_id, width AS image_width, height AS image_height FROM pages WHERE page = 1),
alignment AS (
  SELECT b.image_id, b.id,
         CASE WHEN l.ruolo = 'Callout' THEN 'centro'
              WHEN l.ruolo = 'Titolo' AND abs(b.x + b.width / 2 - s.image_width / 2) < 0.15 * s.image_width THEN 'centro'
              ELSE l.allineamento END AS alignment
  FROM boxes b JOIN logical l USING (image_id, id) JOIN sizes s USING (image_id)),
