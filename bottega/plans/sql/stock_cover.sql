-- How many days each product's stock lasts at the sales rate of the 90 days up to the latest movement.
WITH RECURSIVE
--@ lookups
--@ movements_clean
--@ pivot
--@ articles
--@ images articles_loaded
--@ catalog
--@ master
--@ moves_live
--@ moves_merged
--@ lines_live
--@ lines_merged
moved AS (SELECT SKU AS sku, QTA, CAST(try_strptime(substr(DATA_MOVIMENTO, 1, 8), '%Y%m%d') AS DATE) AS d FROM moves_merged),
sold AS (SELECT sku, qta_spedita, CAST(try_strptime(substr(DATAISO, 1, 8), '%Y%m%d') AS DATE) AS d FROM lines_merged
         WHERE DATA_SPEDIZIONE IS NOT NULL AND DATA_SPEDIZIONE <> '000000'),
as_of AS (SELECT max(d) AS d FROM moved),
suppliers AS (SELECT sku, arg_min(struct_pack(f := fornitore), (article_id IS NULL, article_id)).f AS fornitore
              FROM product_master GROUP BY sku),
stock AS (SELECT sku, sum(CASE WHEN m.d IS NULL OR m.d <= a.d THEN QTA END) AS n FROM moved m, as_of a GROUP BY sku),
sales AS (SELECT sku, sum(CASE WHEN s.d <= a.d AND s.d > a.d - 90 THEN qta_spedita END) AS n FROM sold s, as_of a GROUP BY sku),
both_sides AS (SELECT sku, CAST(coalesce(stock.n, 0) AS BIGINT) AS on_hand, CAST(coalesce(sales.n, 0) AS BIGINT) AS units_sold
               FROM stock FULL JOIN sales USING (sku) WHERE sku IS NOT NULL)
SELECT sku, fornitore, on_hand, units_sold,
       CASE WHEN units_sold > 0 THEN greatest(on_hand, 0) * 90 / CAST(units_sold AS DOUBLE) END AS days_left
FROM both_sides LEFT JOIN suppliers USING (sku)
