-- Logical blocks of each grouping reply, id = position, with defaults.
grouping_replies AS (
  SELECT subject AS image_id, body FROM model_replies
  WHERE task = 'grouping' AND CASE WHEN json_valid(body) THEN json_type(body, '$.blocchi_validi') = 'ARRAY' ELSE false END),
grouping_elements AS (
  SELECT image_id, pos, json_extract(body, '$.blocchi_validi[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.blocchi_validi') AS BIGINT))) AS pos FROM grouping_replies)),
logical AS (
  SELECT image_id, CAST(pos AS INT) AS id,
         coalesce(CAST(json_extract(e, '$.ids_originali') AS INT[]), []) AS ids_originali,
         TRY_CAST(json_extract(e, '$.id_blocco') AS INT) AS id_blocco,
         coalesce(json_extract_string(e, '$.testo_markdown'), '') AS testo,
         coalesce(json_extract_string(e, '$.ruolo'), 'Sconosciuto') AS ruolo,
         coalesce(json_extract_string(e, '$.allineamento'), 'sinistra') AS allineamento
  FROM grouping_elements),
