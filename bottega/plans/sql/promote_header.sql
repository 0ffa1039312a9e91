-- Rows after each workbook's header, as a map from raw header text to cell text (text, else the number).
-- Blank header cells are left out; a header text seen again in the same row keeps its first column.
WITH
--@ items
header_positions AS (
  SELECT file_name, header_row, CAST(generate_subscripts(header, 1) AS INT) AS col_no, unnest(header) AS c
  FROM sheet_heads),
header_cells AS (
  SELECT file_name, header_row, col_no,
         CASE WHEN NOT (c.num IS NULL AND (c.text IS NULL OR regexp_replace(c.text, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')) THEN coalesce(c.text, regexp_replace(CAST(c.num AS VARCHAR), '\.0$', '')) END AS k
  FROM header_positions),
keys AS (SELECT file_name, header_row, k, min(col_no) AS col_no FROM header_cells WHERE k IS NOT NULL GROUP BY ALL),
entries AS (
  SELECT r.file_name, r.row_no, k.col_no, k.k,
         coalesce(r.cells[k.col_no].text, regexp_replace(CAST(r.cells[k.col_no].num AS VARCHAR), '\.0$', '')) AS v
  FROM sheets r JOIN keys k ON r.file_name = k.file_name AND r.row_no > k.header_row)
SELECT file_name, row_no, map_from_entries(list({'k': k, 'v': v} ORDER BY col_no)) AS cells
FROM entries GROUP BY file_name, row_no
