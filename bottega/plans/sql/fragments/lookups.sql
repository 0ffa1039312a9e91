-- Movement code and type lookups: trimmed, blank codes dropped, lowest row_no per code.
codes_trimmed AS (
  SELECT row_no, regexp_replace(MOVIMENTO, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code, regexp_replace(DESCRIZIONE_MOVIMENTO, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS description,
         regexp_replace(CLASSIFICAZIONE, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS classification
  FROM movement_codes),
codes_clean AS (
  SELECT code, arg_min(description, row_no) AS description, arg_min(classification, row_no) AS classification
  FROM codes_trimmed WHERE code IS NOT NULL AND code <> '' GROUP BY code),
types_trimmed AS (
  SELECT row_no, regexp_replace(TIPO, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code, regexp_replace(DESCRIZIONE_TIPO, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS description FROM movement_types),
types_clean AS (
  SELECT code, arg_min(description, row_no) AS description
  FROM types_trimmed WHERE code IS NOT NULL AND code <> '' GROUP BY code),
