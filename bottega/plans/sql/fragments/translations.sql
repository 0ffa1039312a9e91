-- Per image, block and language the last non-empty translated text.
translation_replies AS (
  SELECT subject AS image_id, received_at, reply_id, body FROM model_replies
  WHERE task = 'translation' AND CASE WHEN json_valid(body) THEN json_type(body, '$.traduzioni') = 'ARRAY' ELSE false END),
translation_elements AS (
  SELECT image_id, received_at, reply_id, pos, json_extract(body, '$.traduzioni[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.traduzioni') AS BIGINT))) AS pos FROM translation_replies)),
translation_candidates AS (
  SELECT image_id, received_at, reply_id, pos, TRY_CAST(json_extract(e, '$.id_blocco') AS INT) AS id_blocco, lang,
         json_extract_string(e, '$.testi_tradotti.' || lang) AS testo
  FROM (SELECT *, unnest(['en', 'fr', 'de', 'es', 'nl']) AS lang FROM translation_elements)),
translations AS (
  SELECT image_id, id_blocco, lang, arg_max(testo, (received_at, reply_id, pos)) AS testo
  FROM translation_candidates WHERE testo IS NOT NULL AND testo <> ''
  GROUP BY image_id, id_blocco, lang),
