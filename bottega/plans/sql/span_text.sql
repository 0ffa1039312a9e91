-- Text of each OCR token (empty ones dropped) and block (all kept), cut from the page text.
WITH
--@ ocr
done AS (SELECT 1)
SELECT image_id, page, 'token' AS kind, token_pos AS id, text FROM token_text WHERE text <> ''
UNION ALL
SELECT image_id, page, 'block' AS kind, b.block_id AS id, regexp_replace(coalesce(array_to_string(list_transform(b.segments, lambda s: substr(text, coalesce(s.start, 0) + 1, greatest(coalesce(s."end", length(text)) - coalesce(s.start, 0), 0))), ''), ''), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text FROM page_blocks
