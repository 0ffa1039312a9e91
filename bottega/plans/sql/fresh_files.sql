-- Files created at most six days before 2025-12-31 00:00 UTC, or of unknown time.
SELECT file_id, folder, name, created_time
FROM snapshot_files
WHERE created_time IS NULL OR created_time >= TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 6 DAY
