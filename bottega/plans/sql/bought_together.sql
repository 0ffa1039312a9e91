-- Pairs of products that share orders, with how often they meet compared with chance.
WITH RECURSIVE
--@ lines_live
--@ lines_merged
bought AS (SELECT DISTINCT ORDINE, sku FROM lines_merged WHERE ORDINE IS NOT NULL AND sku IS NOT NULL),
single AS (SELECT sku, count(*) AS n FROM bought GROUP BY sku),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both
          FROM bought a JOIN bought b ON a.ORDINE = b.ORDINE AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, a.n AS orders_a, b.n AS orders_b, orders_both,
       orders_both * (SELECT count(DISTINCT ORDINE) FROM bought) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN single a ON a.sku = sku_a JOIN single b ON b.sku = sku_b
