-- Each block's words in token order joined by spaces, bold words in double asterisks.
WITH
--@ ocr
words AS (
  SELECT m.image_id, m.page, m.block_id, m.token_pos, x.text, x.bold
  FROM membership m JOIN token_text x USING (image_id, page, token_pos)
  WHERE x.text <> '')
SELECT image_id, page, block_id,
       string_agg(CASE WHEN coalesce(bold, false) THEN '**' || text || '**' ELSE text END, ' ' ORDER BY token_pos) AS markdown,
       list(text ORDER BY token_pos) AS words
FROM words GROUP BY image_id, page, block_id
