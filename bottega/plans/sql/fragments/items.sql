-- Shipping items: per workbook the first non-blank row names the columns; later non-blank rows are items.
sheets AS (SELECT DISTINCT file_name, row_no, cells FROM item_sheets),
sheet_rows AS (
  SELECT *, len(list_filter(cells, lambda c: NOT (c.num IS NULL AND (c.text IS NULL OR regexp_replace(c.text, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')))) = 0 AS is_blank FROM sheets),
sheet_heads AS (
  SELECT file_name, min(row_no) AS header_row, arg_min(cells, row_no) AS header
  FROM sheet_rows WHERE NOT is_blank GROUP BY file_name),
sheet_names AS (
  SELECT file_name, header_row,
         list_transform(header, lambda c: coalesce(nullif(upper(regexp_replace(coalesce(c.text, regexp_replace(CAST(c.num AS VARCHAR), '\.0$', '')), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'NAN')) AS names
  FROM sheet_heads),
items AS (
  SELECT r.file_name, r.row_no,
         r.cells[list_position(h.names, 'SKU')] AS sku_cell,
         r.cells[list_position(h.names, 'DIMENSIONI')] AS dim_cell,
         r.cells[list_position(h.names, 'PESO')] AS peso_cell,
         r.cells[list_position(h.names, 'TABELLA')] AS table_cell
  FROM sheet_rows r JOIN sheet_names h ON r.file_name = h.file_name AND r.row_no > h.header_row
  WHERE NOT r.is_blank),
parcel_text AS (
  SELECT file_name, row_no, coalesce(dim_cell.text, regexp_replace(CAST(dim_cell.num AS VARCHAR), '\.0$', '')) AS dim,
         peso_cell.text AS peso_text, peso_cell.num AS peso_num,
         coalesce(table_cell.text, regexp_replace(CAST(table_cell.num AS VARCHAR), '\.0$', '')) AS tabella_raw,
         regexp_extract_all(coalesce(dim_cell.text, regexp_replace(CAST(dim_cell.num AS VARCHAR), '\.0$', '')), '[0-9]+(?:,[0-9]+)?') AS nums
  FROM items),
parcel_weight AS (
  SELECT *, regexp_replace(peso_text, '[a-zA-Z]|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS w0 FROM parcel_text),
parcel_weight2 AS (
  SELECT *, CASE WHEN contains(w0, ',') THEN replace(replace(w0, '.', ''), ',', '.')
                 WHEN regexp_matches(w0, '[.][0-9]{3}$') THEN replace(w0, '.', '')
                 ELSE w0 END AS w1
  FROM parcel_weight),
parcels AS (
  SELECT file_name, row_no,
         CASE WHEN len(nums) >= 3 OR (len(nums) = 2 AND (contains(dim, 'Ø') OR contains(dim, 'ø')))
              THEN CAST(replace(nums[1], ',', '.') AS DOUBLE) END AS d1,
         CASE WHEN len(nums) >= 3 THEN CAST(replace(nums[2], ',', '.') AS DOUBLE)
              WHEN len(nums) = 2 AND (contains(dim, 'Ø') OR contains(dim, 'ø'))
              THEN CAST(replace(nums[1], ',', '.') AS DOUBLE) END AS d2,
         CASE WHEN len(nums) >= 3 THEN CAST(replace(nums[3], ',', '.') AS DOUBLE)
              WHEN len(nums) = 2 AND (contains(dim, 'Ø') OR contains(dim, 'ø'))
              THEN CAST(replace(nums[2], ',', '.') AS DOUBLE) END AS d3,
         CASE WHEN peso_num IS NOT NULL THEN peso_num
              ELSE coalesce(CASE WHEN regexp_matches(w1, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(w1 AS DOUBLE) END, 0.0) END AS PESO_G,
         CASE WHEN tabella_raw IS NULL OR regexp_replace(tabella_raw, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'A' ELSE tabella_raw END AS TABELLA
  FROM parcel_weight2),
billable AS (
  SELECT *, d1 * d2 * d3 / 5 AS volumetric_g,
         CASE WHEN TABELLA = 'B' THEN d1 * d2 * d3 / 5 ELSE greatest(d1 * d2 * d3 / 5, PESO_G) END AS billable_g,
         list_sort([d1, d2, d3]) AS sides
  FROM parcels),
