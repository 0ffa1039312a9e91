-- Ten gallery slots per article: '[path]' removed, split on ',', leading '/' removed.
SELECT id,
       ltrim(items[1], '/') AS gallery_0,
       ltrim(items[2], '/') AS gallery_1,
       ltrim(items[3], '/') AS gallery_2,
       ltrim(items[4], '/') AS gallery_3,
       ltrim(items[5], '/') AS gallery_4,
       ltrim(items[6], '/') AS gallery_5,
       ltrim(items[7], '/') AS gallery_6,
       ltrim(items[8], '/') AS gallery_7,
       ltrim(items[9], '/') AS gallery_8,
       ltrim(items[10], '/') AS gallery_9
FROM (SELECT id, string_split(replace(additional_images, '[path]', ''), ',') AS items FROM article_rows)
