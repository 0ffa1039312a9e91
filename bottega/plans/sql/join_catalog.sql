-- Attributes, articles and galleries fully joined on sku.
WITH
--@ pivot
--@ articles
--@ images articles_loaded
--@ catalog
done AS (SELECT 1)
SELECT sku, article_id, has_attributes, gallery_0, gallery_1, gallery_2, gallery_3, gallery_4, gallery_5,
       gallery_6, gallery_7, gallery_8, gallery_9
FROM catalog_rows
