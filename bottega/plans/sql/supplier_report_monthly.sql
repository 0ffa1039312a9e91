-- Shipped sales per product, supplier, country, payment method and month.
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
         sum(prezzo_totale) AS prezzo_totale, sum(tot_qta_spedita) AS tot_qta_spedita,
         sum(qta_gratuita) AS qta_gratuita
  FROM supplier_daily GROUP BY ALL)
SELECT sku, fornitore, CAST(costo AS DOUBLE) AS costo, iva, nazione_des, pagamento_def, nome,
       anno_spedizione, mese_spedizione, CAST(prezzo_totale AS DOUBLE) AS prezzo_totale,
       CAST(tot_qta_spedita AS BIGINT) AS tot_qta_spedita,
       CAST(CASE WHEN tot_qta_spedita <> 0 THEN prezzo_totale / tot_qta_spedita END AS DOUBLE) AS prezzo_unitario,
       CAST(qta_gratuita AS BIGINT) AS qta_gratuita
FROM monthly
