-- Backfilled movements with the product's supplier from the catalog.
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
SELECT m.SKU, m.MAGAZZINO, m.DATA_MOVIMENTO, m.DOCUMENTO, m.NOMEFILE, m.ID, m.QTA, m.CLASSIFICAZIONE, p.fornitore
FROM moves_merged m LEFT JOIN product_master p ON m.SKU = p.sku
