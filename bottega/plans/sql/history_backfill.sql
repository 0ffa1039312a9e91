-- Per table: cleaned history rows, rows the backfill inserts, and live rows afterwards.
WITH RECURSIVE
--@ lookups
--@ movements_clean
--@ lines_live
--@ lines_merged
--@ heads_live
--@ heads_merged
--@ moves_live
--@ moves_merged
done AS (SELECT 1)
SELECT 'dbo_ordini_righe' AS table_name, (SELECT count(*) FROM lines_history) AS history_rows,
       (SELECT count(*) FROM lines_merged) - (SELECT count(*) FROM lines_live) AS inserted,
       (SELECT count(*) FROM lines_merged) AS live_rows
UNION ALL
SELECT 'dbo_ordini_testate_pag', (SELECT count(*) FROM heads_history),
       (SELECT count(*) FROM heads_merged) - (SELECT count(*) FROM heads_live), (SELECT count(*) FROM heads_merged)
UNION ALL
SELECT 'dbo_movimenti', (SELECT count(*) FROM moves_history),
       (SELECT count(*) FROM moves_merged) - (SELECT count(*) FROM moves_live), (SELECT count(*) FROM moves_merged)
