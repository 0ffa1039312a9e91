-- Every version of each order line across all exports, with the time it was valid.
WITH RECURSIVE
--@ lines_live
times AS (SELECT archive, min(exported_at) AS t FROM order_rows GROUP BY archive),
once AS (SELECT DISTINCT * FROM lines_clean WHERE ORDINE IS NOT NULL AND NUMERO_RIGA IS NOT NULL),
clear AS (SELECT * FROM once QUALIFY count(*) OVER (PARTITION BY ORDINE, NUMERO_RIGA, archive) = 1),
compared AS (
  SELECT c.*, t.t, row_number() OVER w = 1
         OR sku IS DISTINCT FROM lag(sku) OVER w OR qta_spedita IS DISTINCT FROM lag(qta_spedita) OVER w
         OR DATAISO IS DISTINCT FROM lag(DATAISO) OVER w
         OR DATA_SPEDIZIONE IS DISTINCT FROM lag(DATA_SPEDIZIONE) OVER w
         OR PREZZO_UNITARIO IS DISTINCT FROM lag(PREZZO_UNITARIO) OVER w
         OR PREZZO_TOTALE IS DISTINCT FROM lag(PREZZO_TOTALE) OVER w AS changed
  FROM clear c JOIN times t USING (archive)
  WINDOW w AS (PARTITION BY ORDINE, NUMERO_RIGA ORDER BY t.t, archive))
SELECT ORDINE, NUMERO_RIGA, CAST(row_number() OVER v AS INT) AS version, sku, qta_spedita, DATAISO, DATA_SPEDIZIONE,
       PREZZO_UNITARIO, PREZZO_TOTALE, t AS valid_from, lead(t) OVER v AS valid_to
FROM compared WHERE changed
WINDOW v AS (PARTITION BY ORDINE, NUMERO_RIGA ORDER BY t, archive)
