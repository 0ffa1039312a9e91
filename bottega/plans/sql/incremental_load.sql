-- Status per target of the weekly load at 2025-12-31 00:00 UTC with no marker: the newest export
-- (greatest lower-cased zip name in the weekly folder) loads if it is at most six days old or of unknown time.
WITH chosen AS (
  SELECT arg_max(name, (lower(name), file_id)) AS name, arg_max(created_time, (lower(name), file_id)) AS created,
         count(*) AS n
  FROM snapshot_files WHERE folder = 'export_settimanale' AND lower(name) LIKE '%.zip'),
gate AS (
  SELECT name, n > 0 AND (created IS NULL OR created >= TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 6 DAY) AS go
  FROM chosen),
targets AS (
  SELECT 'dbo_ordini_righe' AS table_name, (SELECT count(*) FROM order_rows WHERE regexp_replace(archive, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = (SELECT name FROM gate)) AS n, false AS repeated
  UNION ALL
  SELECT 'dbo_ordini_testate_pag', (SELECT count(*) FROM order_head_rows WHERE regexp_replace(archive, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = (SELECT name FROM gate)), false
  UNION ALL
  SELECT 'dbo_movimenti', (SELECT count(*) FROM movement_rows WHERE regexp_replace(archive, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = (SELECT name FROM gate)), false
  UNION ALL
  SELECT 'dbo_m2_additional_attributes', (SELECT count(*) FROM attribute_rows),
         (SELECT count(*) > 0 FROM (SELECT id FROM attribute_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL
  SELECT 'dbo_m2_articoli', (SELECT count(*) FROM article_rows),
         (SELECT count(*) > 0 FROM (SELECT id FROM article_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)))
SELECT t.table_name, (SELECT name FROM gate) AS archive,
       CASE WHEN (SELECT go FROM gate) THEN t.n ELSE 0 END AS rows_read,
       CASE WHEN NOT (SELECT go FROM gate) THEN 'skipped' WHEN t.repeated THEN 'error' ELSE 'loaded' END AS status
FROM targets t
