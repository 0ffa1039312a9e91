-- Order lines: trimmed rows of every archive.
lines_clean AS (
  SELECT regexp_replace(archive, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS archive, ORDINE, NUMERO_RIGA, regexp_replace(sku, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku, qta_spedita, regexp_replace(DATAISO, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DATAISO, regexp_replace(DATA_SPEDIZIONE, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DATA_SPEDIZIONE,
         regexp_replace(PREZZO_UNITARIO, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS PREZZO_UNITARIO, regexp_replace(PREZZO_TOTALE, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS PREZZO_TOTALE
  FROM order_rows),
lines_weekly AS (SELECT * FROM lines_clean WHERE archive <> 'storico_2023_2025.zip'),
-- Ordered upsert of every weekly archive of lines_weekly into an empty target, keyed by ORDINE, NUMERO_RIGA.
-- Archives apply in ascending lower-cased name.  An archive fails, changing nothing, when it holds a
-- key twice that an earlier successful archive already inserted; the walk below finds those archives.
lines_rows AS (
  SELECT s.*, k.r FROM lines_weekly s
  JOIN (SELECT archive, row_number() OVER (ORDER BY lower(archive), archive) AS r
        FROM (SELECT DISTINCT archive FROM lines_weekly)) k USING (archive)),
lines_counts AS (
  SELECT ORDINE, NUMERO_RIGA, r, count(*) AS n FROM lines_rows WHERE ORDINE IS NOT NULL AND NUMERO_RIGA IS NOT NULL GROUP BY ALL),
lines_conflicts AS (
  SELECT DISTINCT a.r AS later, b.r AS before
  FROM lines_counts a JOIN lines_counts b ON a.ORDINE = b.ORDINE AND a.NUMERO_RIGA = b.NUMERO_RIGA AND b.r < a.r
  WHERE a.n > 1),
lines_walk(r, ok) AS (
  SELECT 0, [0]
  UNION ALL
  SELECT w.r + 1,
         CASE WHEN EXISTS (SELECT 1 FROM lines_conflicts c WHERE c.later = w.r + 1 AND list_contains(w.ok, c.before))
              THEN w.ok ELSE list_append(w.ok, w.r + 1) END
  FROM lines_walk w WHERE w.r < (SELECT coalesce(max(r), 0) FROM lines_rows)),
lines_good AS (
  SELECT * FROM lines_rows
  WHERE list_contains((SELECT ok FROM lines_walk ORDER BY r DESC LIMIT 1), r)),
lines_span AS (
  SELECT ORDINE, NUMERO_RIGA, min(r) AS first_r, max(r) AS last_r FROM lines_good WHERE ORDINE IS NOT NULL AND NUMERO_RIGA IS NOT NULL GROUP BY ALL),
lines_first_n AS (
  SELECT g.ORDINE, g.NUMERO_RIGA, count(*) AS first_n
  FROM lines_good g JOIN lines_span s ON g.ORDINE = s.ORDINE AND g.NUMERO_RIGA = s.NUMERO_RIGA AND g.r = s.first_r GROUP BY ALL),
lines_live AS (
  SELECT ORDINE, NUMERO_RIGA, sku, qta_spedita, DATAISO, DATA_SPEDIZIONE, PREZZO_UNITARIO, PREZZO_TOTALE FROM (
    SELECT g.ORDINE, g.NUMERO_RIGA, g.sku, g.qta_spedita, g.DATAISO, g.DATA_SPEDIZIONE, g.PREZZO_UNITARIO, g.PREZZO_TOTALE, unnest(range(CASE WHEN s.first_r < s.last_r THEN f.first_n ELSE 1 END)) AS copy_no
    FROM lines_good g
    JOIN lines_span s ON g.ORDINE = s.ORDINE AND g.NUMERO_RIGA = s.NUMERO_RIGA AND g.r = s.last_r
    JOIN lines_first_n f ON g.ORDINE = f.ORDINE AND g.NUMERO_RIGA = f.NUMERO_RIGA)
  UNION ALL
  SELECT ORDINE, NUMERO_RIGA, sku, qta_spedita, DATAISO, DATA_SPEDIZIONE, PREZZO_UNITARIO, PREZZO_TOTALE FROM lines_good WHERE NOT (ORDINE IS NOT NULL AND NUMERO_RIGA IS NOT NULL)),
