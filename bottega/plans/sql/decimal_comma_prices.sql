-- Cost and marketplace prices per sku with comma decimal marks.
WITH
--@ pivot
done AS (SELECT 1)
SELECT sku, replace(costo, '.', ',') AS costo, replace(amazon_price_it, '.', ',') AS amazon_price_it, replace(amazon_price_fr, '.', ',') AS amazon_price_fr, replace(amazon_price_de, '.', ',') AS amazon_price_de, replace(amazon_price_gb, '.', ',') AS amazon_price_gb, replace(amazon_price_es, '.', ',') AS amazon_price_es, replace(amazon_price_it_sconto, '.', ',') AS amazon_price_it_sconto, replace(amazon_price_fr_sconto, '.', ',') AS amazon_price_fr_sconto, replace(amazon_price_gb_sconto, '.', ',') AS amazon_price_gb_sconto, replace(amazon_price_de_sconto, '.', ',') AS amazon_price_de_sconto, replace(amazon_price_es_sconto, '.', ',') AS amazon_price_es_sconto
FROM attribute_pivot
