-- Per folder, the zip with the greatest lower-cased name (ties: greatest file_id).
SELECT folder, arg_max(file_id, (lower(name), file_id)) AS file_id,
       arg_max(name, (lower(name), file_id)) AS name,
       arg_max(created_time, (lower(name), file_id)) AS created_time
FROM snapshot_files WHERE lower(name) LIKE '%.zip'
GROUP BY folder
