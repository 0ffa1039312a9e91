-- The weekly 58-column product master.
WITH
--@ pivot
--@ articles
--@ images articles_loaded
--@ catalog
--@ master
done AS (SELECT 1)
SELECT * EXCLUDE (article_id) FROM product_master
