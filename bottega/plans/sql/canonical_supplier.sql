-- Raw and canonical supplier per sku after the ordered replacements.
WITH
--@ pivot
done AS (SELECT 1)
SELECT sku, fornitore AS fornitore_raw,
       replace(replace(fornitore, 'Brixo Toys S.r.l.', 'Brixo Toys Srl'), 'LUDOMANIA SRL', 'Ludomania S.r.l.') AS fornitore
FROM attribute_pivot
