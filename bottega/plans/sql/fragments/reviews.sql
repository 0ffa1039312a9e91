-- Review replies: status 'ko' unless the body is a JSON object with a text status.
reviews AS (
  SELECT subject AS image_id, lang, attempt,
         CASE WHEN NOT json_valid(body) THEN 'ko'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'VARCHAR'
              THEN json_extract_string(body, '$.status') ELSE 'ko' END AS status,
         CASE WHEN NOT json_valid(body) THEN NULL
              WHEN json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.ragionamento') END AS reason
  FROM model_replies WHERE task = 'review'),
