-- Each workbook's header row: raw text per position and its unique upper-cased name (blank -> NAN).
WITH
--@ items
positions AS (
  SELECT file_name, CAST(generate_subscripts(header, 1) - 1 AS INT) AS position, unnest(header) AS c FROM sheet_heads),
named AS (
  SELECT file_name, position, coalesce(c.text, regexp_replace(CAST(c.num AS VARCHAR), '\.0$', '')) AS raw,
         coalesce(nullif(upper(regexp_replace(coalesce(c.text, regexp_replace(CAST(c.num AS VARCHAR), '\.0$', '')), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'NAN') AS base
  FROM positions)
SELECT file_name, position, raw,
       CASE WHEN count(*) OVER w = 0 THEN base ELSE base || '_' || CAST(count(*) OVER w AS VARCHAR) END AS name
FROM named
WINDOW w AS (PARTITION BY file_name, base ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
