-- Product master rows: attributes full-join articles on trimmed sku, then galleries on the attribute sku.
catalog_gallery AS (SELECT id AS g_id, sku AS g_sku, gallery_0, gallery_1, gallery_2, gallery_3, gallery_4, gallery_5, gallery_6, gallery_7, gallery_8, gallery_9 FROM article_images),
catalog_rows AS (
  SELECT coalesce(a.sku, b.sku) AS sku, coalesce(a.a_present, false) AS has_attributes, b.id AS article_id,
         a.* EXCLUDE (a_present), b.*,
         g.*
  FROM (SELECT *, true AS a_present FROM attribute_pivot) a
  FULL JOIN articles_loaded b ON a.sku = b.sku
  FULL JOIN catalog_gallery g ON a.sku = g.g_sku),
