-- Arriving names routed to their inbox: skip processed outputs, accept known suffixes.
WITH names AS (
  SELECT DISTINCT file_name AS name, 'sheets' AS inbox FROM item_sheets WHERE file_name IS NOT NULL
  UNION
  SELECT DISTINCT source_file, 'price_lists' FROM model_replies WHERE source_file IS NOT NULL
  UNION
  SELECT DISTINCT image_id, 'images' FROM ocr_pages WHERE image_id IS NOT NULL)
SELECT name, inbox,
       CASE WHEN contains(name, '_elaborato') THEN 'skip'
            WHEN inbox = 'sheets' THEN 'sheet'
            WHEN inbox = 'price_lists' AND lower(name) LIKE '%.pdf' THEN 'pdf'
            WHEN inbox = 'images' AND (lower(name) LIKE '%.png' OR lower(name) LIKE '%.jpg'
                 OR lower(name) LIKE '%.jpeg' OR lower(name) LIKE '%.webp') THEN 'image'
            ELSE 'reject' END AS route
FROM names
