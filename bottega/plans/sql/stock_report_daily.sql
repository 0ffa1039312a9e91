-- Net movement quantity per product, supplier, site, raw movement date and classification.
WITH RECURSIVE
--@ lookups
--@ movements_clean
--@ pivot
--@ articles
--@ images articles_loaded
--@ catalog
--@ master
--@ moves_live
--@ moves_merged
done AS (SELECT 1)
SELECT m.SKU AS sku, p.fornitore, m.MAGAZZINO AS magazzino, m.DATA_MOVIMENTO,
       substr(m.DATA_MOVIMENTO, 1, 4) AS anno_movimento, substr(m.DATA_MOVIMENTO, 5, 2) AS mese_movimento,
       m.CLASSIFICAZIONE, CAST(sum(m.QTA) AS BIGINT) AS tot_qta
FROM moves_merged m LEFT JOIN product_master p ON m.SKU = p.sku
GROUP BY ALL
