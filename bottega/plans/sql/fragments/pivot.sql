-- Loaded attribute rows pivoted to one row per sku and 33 keys ('_' in a key matches any one character).
attributes_loaded AS (
  SELECT id, regexp_replace(sku, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku, regexp_replace(additional_attributes, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS additional_attributes FROM attribute_rows),
attribute_pivot AS (
  SELECT sku,
         max(CASE WHEN additional_attributes ILIKE 'fornitore=%' THEN substr(additional_attributes, 11) END) AS fornitore,
         max(CASE WHEN additional_attributes ILIKE 'ean=%' THEN substr(additional_attributes, 5) END) AS ean,
         max(CASE WHEN additional_attributes ILIKE 'pdf=%' THEN substr(additional_attributes, 5) END) AS pdf,
         max(CASE WHEN additional_attributes ILIKE 'genere=%' THEN substr(additional_attributes, 8) END) AS genere,
         max(CASE WHEN additional_attributes ILIKE 'marca=%' THEN substr(additional_attributes, 7) END) AS marca,
         max(CASE WHEN additional_attributes ILIKE 'costo=%' THEN substr(additional_attributes, 7) END) AS costo,
         max(CASE WHEN additional_attributes ILIKE 'dimensioni=%' THEN substr(additional_attributes, 12) END) AS dimensioni,
         max(CASE WHEN additional_attributes ILIKE 'dettagli=%' THEN substr(additional_attributes, 10) END) AS dettagli,
         max(CASE WHEN additional_attributes ILIKE 'manufacturer=%' THEN substr(additional_attributes, 14) END) AS manufacturer,
         max(CASE WHEN additional_attributes ILIKE 'tp_ds=%' THEN substr(additional_attributes, 7) END) AS tp_ds,
         max(CASE WHEN additional_attributes ILIKE 'diametro_ruote=%' THEN substr(additional_attributes, 16) END) AS diametro_ruote,
         max(CASE WHEN additional_attributes ILIKE 'ebay_it=%' THEN substr(additional_attributes, 9) END) AS ebay_it,
         max(CASE WHEN additional_attributes ILIKE 'personaggio=%' THEN substr(additional_attributes, 13) END) AS personaggio,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_it=%' THEN substr(additional_attributes, 17) END) AS amazon_price_it,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_fr=%' THEN substr(additional_attributes, 17) END) AS amazon_price_fr,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_de=%' THEN substr(additional_attributes, 17) END) AS amazon_price_de,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_gb=%' THEN substr(additional_attributes, 17) END) AS amazon_price_gb,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_es=%' THEN substr(additional_attributes, 17) END) AS amazon_price_es,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_it_sconto=%' THEN substr(additional_attributes, 24) END) AS amazon_price_it_sconto,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_fr_sconto=%' THEN substr(additional_attributes, 24) END) AS amazon_price_fr_sconto,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_gb_sconto=%' THEN substr(additional_attributes, 24) END) AS amazon_price_gb_sconto,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_de_sconto=%' THEN substr(additional_attributes, 24) END) AS amazon_price_de_sconto,
         max(CASE WHEN additional_attributes ILIKE 'amazon_price_es_sconto=%' THEN substr(additional_attributes, 24) END) AS amazon_price_es_sconto,
         max(CASE WHEN additional_attributes ILIKE 'amazon_it_special_to_date=%' THEN substr(additional_attributes, 27) END) AS amazon_it_special_to_date,
         max(CASE WHEN additional_attributes ILIKE 'amazon_fr_special_to_date=%' THEN substr(additional_attributes, 27) END) AS amazon_fr_special_to_date,
         max(CASE WHEN additional_attributes ILIKE 'amazon_de_special_to_date=%' THEN substr(additional_attributes, 27) END) AS amazon_de_special_to_date,
         max(CASE WHEN additional_attributes ILIKE 'amazon_es_special_to_date=%' THEN substr(additional_attributes, 27) END) AS amazon_es_special_to_date,
         max(CASE WHEN additional_attributes ILIKE 'amazon_gb_special_to_date=%' THEN substr(additional_attributes, 27) END) AS amazon_gb_special_to_date,
         max(CASE WHEN additional_attributes ILIKE 'special_to_date=%' THEN substr(additional_attributes, 17) END) AS special_to_date,
         max(CASE WHEN additional_attributes ILIKE 'special_from_date=%' THEN substr(additional_attributes, 19) END) AS special_from_date,
         max(CASE WHEN additional_attributes ILIKE 'tax_class_name=%' THEN substr(additional_attributes, 16) END) AS iva,
         max(CASE WHEN additional_attributes ILIKE 'privalia_mktplace=%' THEN substr(additional_attributes, 19) END) AS privalia_mktplace,
         max(CASE WHEN additional_attributes ILIKE 'privalia_mktplace_raccomanded=%' THEN substr(additional_attributes, 31) END) AS privalia_mktplace_raccomanded
  FROM attributes_loaded GROUP BY sku),
