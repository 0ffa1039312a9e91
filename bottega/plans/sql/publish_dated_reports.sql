-- The stored copy of the monthly supplier report published for 2025-12-31.
WITH RECURSIVE
--@ pivot
--@ articles
--@ images articles_loaded
--@ catalog
--@ master
--@ lines_live
--@ lines_merged
--@ heads_live
--@ heads_merged
--@ supplier_daily
monthly AS (
  SELECT sku, fornitore, costo, iva, nazione_des, pagamento_def, nome, anno_spedizione, mese_spedizione,
         sum(prezzo_totale) AS prezzo_totale, sum(tot_qta_spedita) AS tot_qta_spedita
  FROM supplier_daily GROUP BY ALL)
SELECT 'supplier' AS report, DATE '2025-12-31' AS report_date, sku, fornitore, anno_spedizione, mese_spedizione,
       CAST(prezzo_totale AS DOUBLE) AS prezzo_totale, CAST(tot_qta_spedita AS BIGINT) AS tot_qta_spedita
FROM monthly
