-- Days without stock per product, judged day by day, with the sales that the 90 days before suggest were lost.
WITH RECURSIVE
--@ lookups
--@ movements_clean
--@ moves_live
--@ moves_merged
--@ lines_live
--@ lines_merged
moved AS (SELECT SKU AS sku, coalesce(QTA, 0) AS q, CAST(try_strptime(substr(DATA_MOVIMENTO, 1, 8), '%Y%m%d') AS DATE) AS d
          FROM moves_merged WHERE SKU IS NOT NULL),
sold AS (SELECT sku, qta_spedita AS q, CAST(try_strptime(substr(DATAISO, 1, 8), '%Y%m%d') AS DATE) AS d FROM lines_merged
         WHERE DATA_SPEDIZIONE IS NOT NULL AND DATA_SPEDIZIONE <> '000000'),
as_of AS (SELECT max(d) AS last FROM moved),
days AS (SELECT sku, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d
         FROM (SELECT sku, min(d) AS first FROM moved GROUP BY sku), as_of WHERE first IS NOT NULL),
undated AS (SELECT sku, sum(q) AS q FROM moved WHERE d IS NULL GROUP BY sku),
dated AS (SELECT sku, d, sum(q) AS q FROM moved WHERE d IS NOT NULL GROUP BY sku, d),
stock AS (SELECT sku, d, coalesce(undated.q, 0) + sum(coalesce(dated.q, 0)) OVER (PARTITION BY sku ORDER BY d) AS level
          FROM days LEFT JOIN dated USING (sku, d) LEFT JOIN undated USING (sku)),
empty AS (SELECT sku, d, d - CAST(row_number() OVER (PARTITION BY sku ORDER BY d) AS INT) AS run FROM stock WHERE level <= 0),
runs AS (SELECT sku, min(d) AS first_day, max(d) AS final_day, CAST(count(*) AS INT) AS days FROM empty GROUP BY sku, run),
lost AS (SELECT r.sku, r.first_day, sum(s.q) AS q FROM runs r JOIN sold s
         ON s.sku = r.sku AND s.d < r.first_day AND s.d >= r.first_day - 90 GROUP BY r.sku, r.first_day)
SELECT sku, first_day, CASE WHEN final_day < last THEN final_day END AS last_day, days,
       CAST(greatest(coalesce(q, 0) * days / 90.0, 0) AS DOUBLE) AS lost_units
FROM runs LEFT JOIN lost USING (sku, first_day), as_of
