-- Order headers: trimmed rows of every archive.
heads_clean AS (
  SELECT regexp_replace(archive, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS archive, ORDINE, regexp_replace(newnew, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS newnew, regexp_replace(NAZIONE_DES, '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS NAZIONE_DES FROM order_head_rows),
heads_weekly AS (SELECT * FROM heads_clean WHERE archive <> 'storico_2023_2025.zip'),
-- Ordered upsert of every weekly archive of heads_weekly into an empty target, keyed by ORDINE.
-- Archives apply in ascending lower-cased name.  An archive fails, changing nothing, when it holds a
-- key twice that an earlier successful archive already inserted; the walk below finds those archives.
heads_rows AS (
  SELECT s.*, k.r FROM heads_weekly s
  JOIN (SELECT archive, row_number() OVER (ORDER BY lower(archive), archive) AS r
        FROM (SELECT DISTINCT archive FROM heads_weekly)) k USING (archive)),
heads_counts AS (
  SELECT ORDINE, r, count(*) AS n FROM heads_rows WHERE ORDINE IS NOT NULL GROUP BY ALL),
heads_conflicts AS (
  SELECT DISTINCT a.r AS later, b.r AS before
  FROM heads_counts a JOIN heads_counts b ON a.ORDINE = b.ORDINE AND b.r < a.r
  WHERE a.n > 1),
heads_walk(r, ok) AS (
  SELECT 0, [0]
  UNION ALL
  SELECT w.r + 1,
         CASE WHEN EXISTS (SELECT 1 FROM heads_conflicts c WHERE c.later = w.r + 1 AND list_contains(w.ok, c.before))
              THEN w.ok ELSE list_append(w.ok, w.r + 1) END
  FROM heads_walk w WHERE w.r < (SELECT coalesce(max(r), 0) FROM heads_rows)),
heads_good AS (
  SELECT * FROM heads_rows
  WHERE list_contains((SELECT ok FROM heads_walk ORDER BY r DESC LIMIT 1), r)),
heads_span AS (
  SELECT ORDINE, min(r) AS first_r, max(r) AS last_r FROM heads_good WHERE ORDINE IS NOT NULL GROUP BY ALL),
heads_first_n AS (
  SELECT g.ORDINE, count(*) AS first_n
  FROM heads_good g JOIN heads_span s ON g.ORDINE = s.ORDINE AND g.r = s.first_r GROUP BY ALL),
heads_live AS (
  SELECT ORDINE, newnew, NAZIONE_DES FROM (
    SELECT g.ORDINE, g.newnew, g.NAZIONE_DES, unnest(range(CASE WHEN s.first_r < s.last_r THEN f.first_n ELSE 1 END)) AS copy_no
    FROM heads_good g
    JOIN heads_span s ON g.ORDINE = s.ORDINE AND g.r = s.last_r
    JOIN heads_first_n f ON g.ORDINE = f.ORDINE)
  UNION ALL
  SELECT ORDINE, newnew, NAZIONE_DES FROM heads_good WHERE NOT (ORDINE IS NOT NULL)),
