-- Every file of the weekly export folder.
SELECT file_id, name, mime_type, created_time, size_bytes
FROM snapshot_files WHERE folder = 'export_settimanale'
