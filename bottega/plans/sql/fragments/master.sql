-- The 58-column product master.
product_master AS (
  SELECT sku,
         ean,
         pdf,
         genere,
         marca,
         dimensioni,
         manufacturer,
         tp_ds,
         diametro_ruote,
         ebay_it,
         personaggio,
         amazon_it_special_to_date,
         amazon_fr_special_to_date,
         amazon_de_special_to_date,
         amazon_es_special_to_date,
         amazon_gb_special_to_date,
         special_to_date,
         special_from_date,
         iva,
         privalia_mktplace,
         privalia_mktplace_raccomanded,
         product_type,
         categories,
         color,
         size,
         price,
         special_price,
         qty,
         parent,
         replace(replace(fornitore, 'Brixo Toys S.r.l.', 'Brixo Toys Srl'), 'LUDOMANIA SRL', 'Ludomania S.r.l.') AS fornitore,
         CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(name, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS name,
         CASE WHEN description IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(description, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS description,
         CASE WHEN short_description IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(short_description, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS short_description,
         CASE WHEN dettagli IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(dettagli, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS dettagli,
         replace(costo, '.', ',') AS costo,
         replace(amazon_price_it, '.', ',') AS amazon_price_it,
         replace(amazon_price_fr, '.', ',') AS amazon_price_fr,
         replace(amazon_price_de, '.', ',') AS amazon_price_de,
         replace(amazon_price_gb, '.', ',') AS amazon_price_gb,
         replace(amazon_price_es, '.', ',') AS amazon_price_es,
         replace(amazon_price_it_sconto, '.', ',') AS amazon_price_it_sconto,
         replace(amazon_price_fr_sconto, '.', ',') AS amazon_price_fr_sconto,
         replace(amazon_price_gb_sconto, '.', ',') AS amazon_price_gb_sconto,
         replace(amazon_price_de_sconto, '.', ',') AS amazon_price_de_sconto,
         replace(amazon_price_es_sconto, '.', ',') AS amazon_price_es_sconto,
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
         CASE WHEN length(gallery_9) > 0 AND length(coalesce(base_image, gallery_9)) >= 2 THEN 'https://media.example.com/catalog/product/' || substr(coalesce(base_image, gallery_9), 1, 2) || '/' || gallery_9 ELSE gallery_9 END AS gallery_9,
         article_id
  FROM (SELECT c.* EXCLUDE (base_image, thumbnail_image, small_image), ai.base_image, ai.thumbnail_image, ai.small_image
        FROM catalog_rows c LEFT JOIN article_images ai ON c.article_id = ai.id)),
