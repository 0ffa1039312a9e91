-- Backfilled order lines whose shipping date is present and not the 000000 sentinel.
WITH RECURSIVE
--@ lines_live
--@ lines_merged
done AS (SELECT 1)
SELECT * FROM lines_merged WHERE DATA_SPEDIZIONE IS NOT NULL AND DATA_SPEDIZIONE <> '000000'
