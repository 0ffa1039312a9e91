-- One row per sku with the 33 attribute columns.
WITH
--@ pivot
done AS (SELECT 1)
SELECT * FROM attribute_pivot
