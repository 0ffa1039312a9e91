-- Movement rows with descriptions and classification from the cleaned lookups.
WITH
--@ lookups
--@ movements_clean
done AS (SELECT 1)
SELECT archive, ID, SKU, MOVIMENTO, TIPO, DESCRIZIONE_MOVIMENTO, CLASSIFICAZIONE, DESCRIZIONE_TIPO
FROM movements_enriched
