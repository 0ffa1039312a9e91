-- Lookups cleaned to one row per code.
WITH
--@ lookups
done AS (SELECT 1)
SELECT 'MOVIMENTO' AS kind, code, description, classification FROM codes_clean
UNION ALL
SELECT 'TIPO' AS kind, code, description, NULL AS classification FROM types_clean
