-- Stock movements: cleaned and enriched rows of the weekly archives.
moves_weekly AS (SELECT * FROM movements_enriched WHERE archive <> 'storico_2023_2025.zip'),
-- Ordered upsert of every weekly archive of moves_weekly into an empty target, keyed by SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID.
-- Archives apply in ascending lower-cased name.  An archive fails, changing nothing, when it holds a
-- key twice that an earlier successful archive already inserted; the walk below finds those archives.
moves_rows AS (
  SELECT s.*, k.r FROM moves_weekly s
  JOIN (SELECT archive, row_number() OVER (ORDER BY lower(archive), archive) AS r
        FROM (SELECT DISTINCT archive FROM moves_weekly)) k USING (archive)),
moves_counts AS (
  SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, r, count(*) AS n FROM moves_rows WHERE SKU IS NOT NULL AND MAGAZZINO IS NOT NULL AND DATA_MOVIMENTO IS NOT NULL AND DOCUMENTO IS NOT NULL AND NOMEFILE IS NOT NULL AND ID IS NOT NULL GROUP BY ALL),
moves_conflicts AS (
  SELECT DISTINCT a.r AS later, b.r AS before
  FROM moves_counts a JOIN moves_counts b ON a.SKU = b.SKU AND a.MAGAZZINO = b.MAGAZZINO AND a.DATA_MOVIMENTO = b.DATA_MOVIMENTO AND a.DOCUMENTO = b.DOCUMENTO AND a.NOMEFILE = b.NOMEFILE AND a.ID = b.ID AND b.r < a.r
  WHERE a.n > 1),
moves_walk(r, ok) AS (
  SELECT 0, [0]
  UNION ALL
  SELECT w.r + 1,
         CASE WHEN EXISTS (SELECT 1 FROM moves_conflicts c WHERE c.later = w.r + 1 AND list_contains(w.ok, c.before))
              THEN w.ok ELSE list_append(w.ok, w.r + 1) END
  FROM moves_walk w WHERE w.r < (SELECT coalesce(max(r), 0) FROM moves_rows)),
moves_good AS (
  SELECT * FROM moves_rows
  WHERE list_contains((SELECT ok FROM moves_walk ORDER BY r DESC LIMIT 1), r)),
moves_span AS (
  SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, min(r) AS first_r, max(r) AS last_r FROM moves_good WHERE SKU IS NOT NULL AND MAGAZZINO IS NOT NULL AND DATA_MOVIMENTO IS NOT NULL AND DOCUMENTO IS NOT NULL AND NOMEFILE IS NOT NULL AND ID IS NOT NULL GROUP BY ALL),
moves_first_n AS (
  SELECT g.SKU, g.MAGAZZINO, g.DATA_MOVIMENTO, g.DOCUMENTO, g.NOMEFILE, g.ID, count(*) AS first_n
  FROM moves_good g JOIN moves_span s ON g.SKU = s.SKU AND g.MAGAZZINO = s.MAGAZZINO AND g.DATA_MOVIMENTO = s.DATA_MOVIMENTO AND g.DOCUMENTO = s.DOCUMENTO AND g.NOMEFILE = s.NOMEFILE AND g.ID = s.ID AND g.r = s.first_r GROUP BY ALL),
moves_live AS (
  SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, QTA, MOVIMENTO, TIPO, DESCRIZIONE_MOVIMENTO, CLASSIFICAZIONE, DESCRIZIONE_TIPO FROM (
    SELECT g.SKU, g.MAGAZZINO, g.DATA_MOVIMENTO, g.DOCUMENTO, g.NOMEFILE, g.ID, g.QTA, g.MOVIMENTO, g.TIPO, g.DESCRIZIONE_MOVIMENTO, g.CLASSIFICAZIONE, g.DESCRIZIONE_TIPO, unnest(range(CASE WHEN s.first_r < s.last_r THEN f.first_n ELSE 1 END)) AS copy_no
    FROM moves_good g
    JOIN moves_span s ON g.SKU = s.SKU AND g.MAGAZZINO = s.MAGAZZINO AND g.DATA_MOVIMENTO = s.DATA_MOVIMENTO AND g.DOCUMENTO = s.DOCUMENTO AND g.NOMEFILE = s.NOMEFILE AND g.ID = s.ID AND g.r = s.last_r
    JOIN moves_first_n f ON g.SKU = f.SKU AND g.MAGAZZINO = f.MAGAZZINO AND g.DATA_MOVIMENTO = f.DATA_MOVIMENTO AND g.DOCUMENTO = f.DOCUMENTO AND g.NOMEFILE = f.NOMEFILE AND g.ID = f.ID)
  UNION ALL
  SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, QTA, MOVIMENTO, TIPO, DESCRIZIONE_MOVIMENTO, CLASSIFICAZIONE, DESCRIZIONE_TIPO FROM moves_good WHERE NOT (SKU IS NOT NULL AND MAGAZZINO IS NOT NULL AND DATA_MOVIMENTO IS NOT NULL AND DOCUMENTO IS NOT NULL AND NOMEFILE IS NOT NULL AND ID IS NOT NULL)),
