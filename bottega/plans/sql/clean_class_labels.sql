-- Rate-card class labels cut before the first ':', '≤' or '<', stripped.
WITH
--@ rate_rows
done AS (SELECT 1)
SELECT reply_id, row_pos, regexp_replace(regexp_extract(dimensioni, '^[^:≤<]*', 0), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS classe FROM rate_rows
