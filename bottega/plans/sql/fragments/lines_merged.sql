-- Live rows plus history rows whose key no live row holds; NULL-keyed history rows always go in.
lines_history AS (SELECT ORDINE, NUMERO_RIGA, sku, qta_spedita, DATAISO, DATA_SPEDIZIONE, PREZZO_UNITARIO, PREZZO_TOTALE FROM lines_clean WHERE archive = 'storico_2023_2025.zip'),
lines_merged AS (
  SELECT ORDINE, NUMERO_RIGA, sku, qta_spedita, DATAISO, DATA_SPEDIZIONE, PREZZO_UNITARIO, PREZZO_TOTALE FROM lines_live
  UNION ALL
  SELECT ORDINE, NUMERO_RIGA, sku, qta_spedita, DATAISO, DATA_SPEDIZIONE, PREZZO_UNITARIO, PREZZO_TOTALE FROM lines_history h
  WHERE NOT (h.ORDINE IS NOT NULL AND h.NUMERO_RIGA IS NOT NULL)
     OR NOT EXISTS (SELECT 1 FROM lines_live l WHERE l.ORDINE = h.ORDINE AND l.NUMERO_RIGA = h.NUMERO_RIGA)),
