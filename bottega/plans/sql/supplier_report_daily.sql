-- Shipped sales per product, supplier, country, payment method and shipping day.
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
done AS (SELECT 1)
SELECT sku, fornitore, CAST(costo AS DOUBLE) AS costo, iva, nazione_des, pagamento_def, nome, data_spedizione,
       anno_spedizione, mese_spedizione, CAST(prezzo_totale AS DOUBLE) AS prezzo_totale,
       CAST(tot_qta_spedita AS BIGINT) AS tot_qta_spedita,
       CAST(CASE WHEN tot_qta_spedita <> 0 THEN prezzo_totale / tot_qta_spedita END AS DOUBLE) AS prezzo_unitario,
       CAST(qta_gratuita AS BIGINT) AS qta_gratuita
FROM supplier_daily
