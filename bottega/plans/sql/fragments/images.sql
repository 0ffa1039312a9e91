-- Per article of {source}: every image in one list (base, thumbnail, small, then the gallery), cleaned alike.
article_images AS (
  SELECT id, sku, images[1] AS base_image, images[2] AS thumbnail_image, images[3] AS small_image,
         images[4] AS gallery_0, images[5] AS gallery_1, images[6] AS gallery_2, images[7] AS gallery_3, images[8] AS gallery_4,
         images[9] AS gallery_5, images[10] AS gallery_6, images[11] AS gallery_7, images[12] AS gallery_8, images[13] AS gallery_9
  FROM (SELECT id, sku, [regexp_replace(replace(path, '[path]', ''), '^/+', '') FOR path IN list_concat(
          [base_image, thumbnail_image, small_image],
          string_split(replace(additional_images, '[path]', ''), ','))] AS images
        FROM {source})),
