-- Shipped lines with catalog supplier, cost, VAT and name and the order's country and payment.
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
shipped AS (SELECT * FROM lines_merged WHERE DATA_SPEDIZIONE IS NOT NULL AND DATA_SPEDIZIONE <> '000000')
SELECT s.ORDINE, s.NUMERO_RIGA, s.sku, s.qta_spedita, s.DATAISO, s.PREZZO_UNITARIO, s.PREZZO_TOTALE,
       m.fornitore, m.costo, m.iva, m.name, h.NAZIONE_DES, h.newnew AS pagamento_def
FROM shipped s
LEFT JOIN product_master m ON s.sku = m.sku
LEFT JOIN heads_merged h ON s.ORDINE = h.ORDINE
