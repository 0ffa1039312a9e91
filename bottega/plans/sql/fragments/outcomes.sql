-- Review loop outcome per image and language, and the corrections of the attempts before the final one.
fixed AS (SELECT DISTINCT image_id, lang, attempt FROM corrections),
reasons AS (
  SELECT r.image_id, r.lang, r.attempt,
         CASE WHEN r.status = 'ok' THEN 'approved'
              WHEN r.attempt >= 3 THEN 'max_attempts'
              WHEN f.attempt IS NULL THEN 'no_corrections' END AS reason
  FROM reviews r LEFT JOIN fixed f USING (image_id, lang, attempt)),
outcomes AS (
  SELECT image_id, lang,
         CAST(coalesce(min(attempt) FILTER (WHERE reason IS NOT NULL), max(attempt)) AS INT) AS final_attempt,
         coalesce(arg_min(reason, attempt) FILTER (WHERE reason IS NOT NULL), 'incomplete') AS reason
  FROM reasons GROUP BY image_id, lang),
applied AS (
  SELECT c.* FROM corrections c JOIN outcomes o USING (image_id, lang) WHERE c.attempt < o.final_attempt),
block_counts AS (SELECT image_id, count(*) AS n FROM logical GROUP BY image_id),
appended AS (
  SELECT a.image_id, a.lang,
         CAST(coalesce(b.n, 0) + row_number() OVER (PARTITION BY a.image_id, a.lang ORDER BY a.attempt, a.pos) - 1 AS INT) AS id,
         a.id_ocr_mancante, 'Callout' AS ruolo, 'sinistra' AS allineamento, coalesce(a.nuovo_testo, '') AS testo,
         a.attempt, a.pos
  FROM applied a LEFT JOIN block_counts b USING (image_id)
  WHERE a.id_ocr_mancante IS NOT NULL),
base_texts AS (
  SELECT l.image_id, x.lang, l.id, coalesce(t.testo, l.testo) AS testo
  FROM (SELECT *, unnest(['en', 'fr', 'de', 'es', 'nl']) AS lang FROM logical) x
  JOIN logical l ON l.image_id = x.image_id AND l.id = x.id
  LEFT JOIN translations t ON t.image_id = x.image_id AND t.id_blocco = x.id AND t.lang = x.lang
  UNION ALL
  SELECT image_id, lang, id, testo FROM appended),
fixes AS (
  SELECT a.*, CASE WHEN a.id_ocr_mancante IS NOT NULL THEN p.id ELSE a.id_blocco_logico END AS target
  FROM applied a LEFT JOIN appended p USING (image_id, lang, attempt, pos)),
fix_values AS (
  SELECT image_id, lang, target AS id,
         arg_max(nuovo_testo, (attempt, pos)) FILTER (WHERE nuovo_testo IS NOT NULL AND nuovo_testo <> '') AS new_text,
         arg_max(offset_x_pct, (attempt, pos)) FILTER (WHERE offset_x_pct <> 0 OR offset_y_pct <> 0) AS off_x,
         arg_max(offset_y_pct, (attempt, pos)) FILTER (WHERE offset_x_pct <> 0 OR offset_y_pct <> 0) AS off_y,
         arg_max(parole_da_preservare, (attempt, pos)) FILTER (WHERE len(parole_da_preservare) > 0) AS prot
  FROM fixes WHERE target IS NOT NULL GROUP BY image_id, lang, target),
corrected AS (
  SELECT b.image_id, b.lang, b.id, coalesce(f.new_text, b.testo) AS testo,
         coalesce(f.off_x, 0.0) AS offset_x_pct, coalesce(f.off_y, 0.0) AS offset_y_pct,
         coalesce(f.prot, []) AS protected
  FROM base_texts b LEFT JOIN fix_values f USING (image_id, lang, id)),
