-- Movement codes and types without a lookup row, NULL included, with their movement counts.
WITH
--@ lookups
--@ movements_clean
done AS (SELECT 1)
SELECT 'MOVIMENTO' AS kind, MOVIMENTO AS code, count(*) AS rows
FROM movements_norm WHERE MOVIMENTO IS NULL OR MOVIMENTO NOT IN (SELECT code FROM codes_clean)
GROUP BY MOVIMENTO
UNION ALL
SELECT 'TIPO' AS kind, TIPO AS code, count(*) AS rows
FROM movements_norm WHERE TIPO IS NULL OR TIPO NOT IN (SELECT code FROM types_clean)
GROUP BY TIPO
