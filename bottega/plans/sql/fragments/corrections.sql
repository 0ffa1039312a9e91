-- Correction replies: one row per element of 'correzioni', in order.
correction_replies AS (
  SELECT subject AS image_id, lang, attempt, body FROM model_replies
  WHERE task = 'correction' AND CASE WHEN json_valid(body) THEN json_type(body, '$.correzioni') = 'ARRAY' ELSE false END),
correction_elements AS (
  SELECT image_id, lang, attempt, pos, json_extract(body, '$.correzioni[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.correzioni') AS BIGINT))) AS pos FROM correction_replies)),
corrections AS (
  SELECT image_id, lang, attempt, CAST(pos AS INT) AS pos,
         TRY_CAST(json_extract(e, '$.id_blocco_logico') AS INT) AS id_blocco_logico,
         TRY_CAST(json_extract(e, '$.id_ocr_mancante') AS INT) AS id_ocr_mancante,
         json_extract_string(e, '$.nuovo_testo') AS nuovo_testo,
         coalesce(TRY_CAST(json_extract(e, '$.offset_x_pct') AS DOUBLE), 0.0) AS offset_x_pct,
         coalesce(TRY_CAST(json_extract(e, '$.offset_y_pct') AS DOUBLE), 0.0) AS offset_y_pct,
         coalesce(CAST(json_extract(e, '$.parole_da_preservare') AS VARCHAR[]), []) AS parole_da_preservare
  FROM correction_elements),
