-- Public image URLs foldered by the first two characters of the cleaned base image.
WITH
--@ images article_rows
done AS (SELECT 1)
SELECT id,
       CASE WHEN length(base_image) > 0 AND length(coalesce(base_image, base_image)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, base_image), 1, 2) || '/' || base_image ELSE base_image END AS base_image,
       CASE WHEN length(thumbnail_image) > 0 AND length(coalesce(base_image, thumbnail_image)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, thumbnail_image), 1, 2) || '/' || thumbnail_image ELSE thumbnail_image END AS thumbnail_image,
       CASE WHEN length(small_image) > 0 AND length(coalesce(base_image, small_image)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, small_image), 1, 2) || '/' || small_image ELSE small_image END AS small_image,
       CASE WHEN length(gallery_0) > 0 AND length(coalesce(base_image, gallery_0)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_0), 1, 2) || '/' || gallery_0 ELSE gallery_0 END AS gallery_0,
       CASE WHEN length(gallery_1) > 0 AND length(coalesce(base_image, gallery_1)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_1), 1, 2) || '/' || gallery_1 ELSE gallery_1 END AS gallery_1,
       CASE WHEN length(gallery_2) > 0 AND length(coalesce(base_image, gallery_2)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_2), 1, 2) || '/' || gallery_2 ELSE gallery_2 END AS gallery_2,
       CASE WHEN length(gallery_3) > 0 AND length(coalesce(base_image, gallery_3)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_3), 1, 2) || '/' || gallery_3 ELSE gallery_3 END AS gallery_3,
       CASE WHEN length(gallery_4) > 0 AND length(coalesce(base_image, gallery_4)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_4), 1, 2) || '/' || gallery_4 ELSE gallery_4 END AS gallery_4,
       CASE WHEN length(gallery_5) > 0 AND length(coalesce(base_image, gallery_5)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_5), 1, 2) || '/' || gallery_5 ELSE gallery_5 END AS gallery_5,
       CASE WHEN length(gallery_6) > 0 AND length(coalesce(base_image, gallery_6)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_6), 1, 2) || '/' || gallery_6 ELSE gallery_6 END AS gallery_6,
       CASE WHEN length(gallery_7) > 0 AND length(coalesce(base_image, gallery_7)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_7), 1, 2) || '/' || gallery_7 ELSE gallery_7 END AS gallery_7,
       CASE WHEN length(gallery_8) > 0 AND length(coalesce(base_image, gallery_8)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_8), 1, 2) || '/' || gallery_8 ELSE gallery_8 END AS gallery_8,
       CASE WHEN length(gallery_9) > 0 AND length(coalesce(base_image, gallery_9)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_9), 1, 2) || '/' || gallery_9 ELSE gallery_9 END AS gallery_9
FROM article_images
