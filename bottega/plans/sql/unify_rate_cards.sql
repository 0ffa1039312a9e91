-- One long rate table of market, rate table, class, band, price and increment.
WITH
--@ rate_rows
--@ cards
markets AS (SELECT * FROM (VALUES ('IT', 'A', 'IT_DE_A', 'IT_EUR'), ('IT', 'B', 'IT_DE_B', 'IT_EUR'), ('DE', 'A', 'IT_DE_A', 'DE_EUR'), ('DE', 'B', 'IT_DE_B', 'DE_EUR'), ('FR', 'A', 'FR_SP_A', 'CEP_IT_ES_FR_EUR'), ('FR', 'B', 'FR_SP_B', 'FR_EUR'), ('SP', 'A', 'FR_SP_A', 'CEP_IT_ES_FR_EUR'), ('SP', 'B', 'FR_SP_B', 'ES_EUR')) t(market, tabella, card, lane))
SELECT m.market, m.tabella, c.classe, c.band_g, c.price, c.increment
FROM cards c JOIN markets m USING (card, lane)
