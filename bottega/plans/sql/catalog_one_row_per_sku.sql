-- One master row per non-null sku, from its lowest article id (rows without an article last).
WITH
--@ pivot
--@ articles
--@ images articles_loaded
--@ catalog
--@ master
done AS (SELECT 1)
SELECT sku, arg_min(fornitore, (article_id IS NULL, article_id)) AS fornitore,
       arg_min(costo, (article_id IS NULL, article_id)) AS costo,
       arg_min(iva, (article_id IS NULL, article_id)) AS iva,
       arg_min(name, (article_id IS NULL, article_id)) AS name
FROM product_master WHERE sku IS NOT NULL GROUP BY sku
