-- Files newer than their folder's last processed time (weekly folder processed up to 2025-12-01;
-- the history folder's mark is unknown, so every one of its files passes).
WITH ledger AS (
  SELECT * FROM (VALUES ('export_settimanale', TIMESTAMPTZ '2025-12-01 00:00:00+00'),
                        ('storico', CAST(NULL AS TIMESTAMPTZ))) t(folder, processed_at)),
marks AS (SELECT folder, max(processed_at) AS mark FROM ledger GROUP BY folder)
SELECT f.file_id, f.folder, f.name, f.created_time
FROM snapshot_files f LEFT JOIN marks m USING (folder)
WHERE m.mark IS NULL OR f.created_time IS NULL OR f.created_time > m.mark
