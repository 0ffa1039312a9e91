-- Rate-card class labels that are no class of the card's rate table, with the rows carrying them.
WITH
--@ rate_rows
--@ cards
known AS (SELECT * FROM (VALUES ('B', 'Pacco piccolo 1'), ('B', 'Pacco piccolo 2'), ('B', 'Pacco piccolo 3'), ('B', 'Pacco medio 1'), ('B', 'Pacco medio 2'), ('B', 'Pacco grande 1'), ('B', 'Pacco grande 2'), ('A', 'Busta leggera'), ('A', 'Busta standard'), ('A', 'Busta grande'), ('A', 'Busta extra large'), ('A', 'Pacco piccolo'), ('A', 'Pacco standard'), ('A', 'Fuori misura piccolo'), ('A', 'Fuori misura standard leggero'), ('A', 'Fuori misura standard pesante'), ('A', 'Fuori misura standard grande'), ('A', 'Fuori misura ingombrante'), ('A', 'Fuori misura pesante')) t(tabella, classe)),
card_tables AS (SELECT * FROM (VALUES ('IT_DE_A', 'A'), ('IT_DE_B', 'B'), ('FR_SP_A', 'A'), ('FR_SP_B', 'B')) t(card, tabella)),
labelled AS (SELECT DISTINCT c.card, c.row_pos, c.classe, t.tabella FROM cards c JOIN card_tables t USING (card))
SELECT card, classe, count(*) AS rows
FROM labelled l
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.tabella = l.tabella AND k.classe = l.classe)
GROUP BY card, classe
