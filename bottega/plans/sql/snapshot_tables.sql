-- Rows per archive and snapshot table, with the archive's export time.
SELECT archive, 'dbo_ordini_righe' AS table_name, count(*) AS rows, max(exported_at) AS exported_at
FROM order_rows GROUP BY archive
UNION ALL
SELECT archive, 'dbo_ordini_testate_pag', count(*), max(exported_at) FROM order_head_rows GROUP BY archive
UNION ALL
SELECT archive, 'dbo_movimenti', count(*), max(exported_at) FROM movement_rows GROUP BY archive
