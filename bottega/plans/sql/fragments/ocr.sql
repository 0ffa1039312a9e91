-- OCR pages without repeated copies; tokens and blocks with their spans and texts.
pages AS (SELECT DISTINCT ON (image_id, page) * FROM ocr_pages),
page_tokens AS (SELECT image_id, page, width, height, text, unnest(tokens) AS t FROM pages),
page_blocks AS (SELECT image_id, page, text, unnest(blocks) AS b FROM pages),
token_text AS (
  SELECT image_id, page, t.token_pos AS token_pos, regexp_replace(coalesce(array_to_string(list_transform(t.segments, lambda s: substr(text, coalesce(s.start, 0) + 1, greatest(coalesce(s."end", length(text)) - coalesce(s.start, 0), 0))), ''), ''), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text, t.bold AS bold
  FROM page_tokens),
token_span AS (
  SELECT image_id, page, t.token_pos AS token_pos, coalesce(t.segments[1].start, 0) AS ts,
         t.segments[len(t.segments)]."end" AS te
  FROM page_tokens WHERE len(t.segments) > 0),
block_span AS (
  SELECT image_id, page, b.block_id AS block_id, coalesce(b.segments[1].start, 0) AS bs,
         b.segments[len(b.segments)]."end" AS be
  FROM page_blocks WHERE len(b.segments) > 0),
membership AS (
  SELECT k.image_id, k.page, k.block_id, t.token_pos,
         CAST(row_number() OVER (PARTITION BY k.image_id, k.page, k.block_id ORDER BY t.token_pos) - 1 AS INT) AS pos
  FROM token_span t JOIN block_span k ON t.image_id = k.image_id AND t.page = k.page
  WHERE t.ts >= k.bs AND t.te <= k.be),
