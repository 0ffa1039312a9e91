-- Daily supplier sales over the order facts, with exact decimal sums.
shipped AS (SELECT * FROM lines_merged WHERE DATA_SPEDIZIONE IS NOT NULL AND DATA_SPEDIZIONE <> '000000'),
facts AS (
  SELECT s.sku, m.fornitore, CASE WHEN regexp_matches(replace(m.costo, ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(replace(m.costo, ',', '.') AS DECIMAL(38,10)) END AS costo, m.iva, h.NAZIONE_DES AS nazione_des,
         h.newnew AS pagamento_def, trim(m.name, '"') AS nome,
         CASE WHEN regexp_matches(substr(s.DATAISO, 1, 8), '^[0-9]{8}$')
              THEN CAST(try_strptime(substr(s.DATAISO, 1, 8), '%Y%m%d') AS DATE) END AS data_spedizione,
         substr(s.DATAISO, 1, 4) AS anno_spedizione, substr(s.DATAISO, 5, 2) AS mese_spedizione,
         CASE WHEN regexp_matches(replace(s.PREZZO_TOTALE, ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(replace(s.PREZZO_TOTALE, ',', '.') AS DECIMAL(38,10)) END AS totale, CASE WHEN regexp_matches(replace(s.PREZZO_UNITARIO, ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(replace(s.PREZZO_UNITARIO, ',', '.') AS DECIMAL(38,10)) END AS unitario, s.qta_spedita
  FROM shipped s
  LEFT JOIN product_master m ON s.sku = m.sku
  LEFT JOIN heads_merged h ON s.ORDINE = h.ORDINE),
supplier_daily AS (
  SELECT sku, fornitore, costo, iva, nazione_des, pagamento_def, nome, data_spedizione, anno_spedizione,
         mese_spedizione, sum(totale) AS prezzo_totale, sum(qta_spedita) AS tot_qta_spedita,
         sum(CASE WHEN unitario = 0 THEN qta_spedita END) AS qta_gratuita
  FROM facts GROUP BY ALL),
