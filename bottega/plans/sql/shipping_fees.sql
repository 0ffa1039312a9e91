-- Every item with its sides, weights, class and one fee column per market.
WITH
--@ items
--@ rate_rows
--@ cards
markets AS (SELECT * FROM (VALUES ('IT', 'A', 'IT_DE_A', 'IT_EUR'), ('IT', 'B', 'IT_DE_B', 'IT_EUR'), ('DE', 'A', 'IT_DE_A', 'DE_EUR'), ('DE', 'B', 'IT_DE_B', 'DE_EUR'), ('FR', 'A', 'FR_SP_A', 'CEP_IT_ES_FR_EUR'), ('FR', 'B', 'FR_SP_B', 'FR_EUR'), ('SP', 'A', 'FR_SP_A', 'CEP_IT_ES_FR_EUR'), ('SP', 'B', 'FR_SP_B', 'ES_EUR')) t(market, tabella, card, lane)),
rates AS (SELECT m.market, m.tabella, c.classe, c.band_g, c.price, c.increment FROM cards c JOIN markets m USING (card, lane)),
usable AS (
  SELECT market, tabella, classe, coalesce(band_g, 0) AS b, coalesce(price, 0.0) AS p, coalesce(increment, 0.0) AS inc
  FROM rates r
  WHERE band_g IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM rates q WHERE q.market = r.market AND q.tabella = r.tabella AND q.classe IS NOT DISTINCT FROM r.classe
      AND q.band_g IS NOT NULL)),
steps AS (SELECT * FROM (VALUES ('B', 'Pacco piccolo 1', 100), ('B', 'Pacco piccolo 2', 100), ('B', 'Pacco piccolo 3', 100), ('B', 'Pacco medio 1', 100), ('B', 'Pacco medio 2', 100), ('B', 'Pacco grande 1', 100), ('B', 'Pacco grande 2', 100), ('A', 'Busta leggera', 0), ('A', 'Busta standard', 0), ('A', 'Busta grande', 0), ('A', 'Busta extra large', 0), ('A', 'Pacco piccolo', 0), ('A', 'Pacco standard', 0), ('A', 'Fuori misura piccolo', 1000), ('A', 'Fuori misura standard leggero', 1000), ('A', 'Fuori misura standard pesante', 1000), ('A', 'Fuori misura standard grande', 1000), ('A', 'Fuori misura ingombrante', 1000), ('A', 'Fuori misura pesante', 1000)) t(tabella, classe, step)),
classified AS (
  SELECT *,
    CASE WHEN TABELLA NOT IN ('A', 'B') THEN 'Tabella sconosciuta'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 7 AND sides[2] <= 25 AND sides[3] <= 35 THEN 'Pacco piccolo 1'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 9 AND sides[2] <= 25 AND sides[3] <= 35 THEN 'Pacco piccolo 2'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 12 AND sides[2] <= 25 AND sides[3] <= 35 THEN 'Pacco piccolo 3'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 6 AND sides[2] <= 30 AND sides[3] <= 40 THEN 'Pacco medio 1'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 20 AND sides[2] <= 30 AND sides[3] <= 40 THEN 'Pacco medio 2'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 10 AND sides[2] <= 34 AND sides[3] <= 45 THEN 'Pacco grande 1'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 26 AND sides[2] <= 34 AND sides[3] <= 45 THEN 'Pacco grande 2'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 100 AND sides[1] <= 2.5 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta leggera'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 460 AND sides[1] <= 2.5 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta standard'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 960 AND sides[1] <= 4 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta grande'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 960 AND sides[1] <= 6 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta extra large'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 12 AND sides[2] <= 25 AND sides[3] <= 35 AND volumetric_g <= 2100 THEN 'Pacco piccolo'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 26 AND sides[2] <= 34 AND sides[3] <= 45 AND volumetric_g <= 7960 THEN 'Pacco standard'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 1760 AND sides[1] <= 46 AND sides[2] <= 46 AND sides[3] <= 61 AND volumetric_g <= 25820 THEN 'Fuori misura piccolo'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 15000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 101 AND volumetric_g <= 72720 THEN 'Fuori misura standard leggero'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 23000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 101 AND volumetric_g <= 72720 THEN 'Fuori misura standard pesante'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 23000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 120 AND volumetric_g <= 86400 THEN 'Fuori misura standard grande'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 23000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 120 AND volumetric_g <= 126000 THEN 'Fuori misura ingombrante'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 31500 AND volumetric_g <= 126000 THEN 'Fuori misura pesante'
         ELSE 'Tipo ' || TABELLA || ' - Fuori range / Non classificato' END AS CLASSE
  FROM billable),
per_market AS (
  SELECT i.file_name, i.row_no, i.billable_g, i.market, s.step,
         (SELECT count(*) FROM usable u WHERE u.market = i.market AND u.tabella = i.TABELLA AND u.classe = i.CLASSE) AS n_rates,
         (SELECT arg_min(u.p, (u.b, u.p, u.inc)) FROM usable u WHERE u.market = i.market AND u.tabella = i.TABELLA
            AND u.classe = i.CLASSE AND u.b >= i.billable_g) AS flat_price,
         (SELECT arg_min(u.b, (u.b, u.p, u.inc)) FROM usable u WHERE u.market = i.market AND u.tabella = i.TABELLA AND u.classe = i.CLASSE) AS low_b,
         (SELECT arg_min(u.p, (u.b, u.p, u.inc)) FROM usable u WHERE u.market = i.market AND u.tabella = i.TABELLA AND u.classe = i.CLASSE) AS low_p,
         (SELECT arg_min(u.inc, (u.b, u.p, u.inc)) FROM usable u WHERE u.market = i.market AND u.tabella = i.TABELLA AND u.classe = i.CLASSE) AS low_inc
  FROM (SELECT *, unnest(['IT', 'DE', 'FR', 'SP']) AS market FROM classified) i
  LEFT JOIN steps s ON s.tabella = i.TABELLA AND s.classe = i.CLASSE),
statused AS (
  SELECT *, CASE WHEN step IS NULL THEN 'no_class' WHEN n_rates = 0 THEN 'no_rate'
                 WHEN step = 0 AND flat_price IS NULL THEN 'no_band' ELSE 'ok' END AS fee_status
  FROM per_market),
fees AS (
SELECT file_name, row_no, market,
       CASE WHEN fee_status <> 'ok' THEN 0.0
            WHEN step = 0 THEN flat_price
            ELSE low_p + (CASE WHEN billable_g - low_b > 0 THEN ceil((billable_g - low_b) / step) ELSE 0 END) * low_inc
       END AS fee, fee_status
FROM statused)
SELECT c.file_name, c.row_no, coalesce(i.sku_cell.text, regexp_replace(CAST(i.sku_cell.num AS VARCHAR), '\.0$', '')) AS SKU, p.dim AS DIMENSIONI,
       c.TABELLA, c.d1, c.d2, c.d3, c.PESO_G, c.volumetric_g, c.billable_g, c.CLASSE,
       max(f.fee) FILTER (WHERE f.market = 'IT') AS "Trasporto IT", max(f.fee) FILTER (WHERE f.market = 'DE') AS "Trasporto DE",
       max(f.fee) FILTER (WHERE f.market = 'FR') AS "Trasporto FR", max(f.fee) FILTER (WHERE f.market = 'SP') AS "Trasporto SP"
FROM classified c
JOIN items i USING (file_name, row_no)
JOIN parcel_text p USING (file_name, row_no)
JOIN fees f USING (file_name, row_no)
GROUP BY ALL
