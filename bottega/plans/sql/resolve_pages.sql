-- Price-list page of each card: lowest row_no whose trimmed region and class match, ignoring case.
WITH requests AS (
  SELECT * FROM (VALUES ('IT_DE_A', 'IT_DE', 'A'), ('IT_DE_B', 'IT_DE', 'B'), ('FR_SP_A', 'FR_SP', 'A'),
                        ('FR_SP_B', 'FR_SP', 'B')) t(card, regione, classe))
SELECT r.card, r.regione, r.classe, CAST(arg_min(p.pagina, p.row_no) AS INT) AS pagina
FROM requests r JOIN page_index p
  ON upper(regexp_replace(p.regione, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = r.regione AND upper(regexp_replace(p.classe, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = r.classe
GROUP BY r.card, r.regione, r.classe
