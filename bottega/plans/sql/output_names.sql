-- Processed sheet names and dated, per-language image names (day 2025-12-31).
WITH sheets AS (SELECT DISTINCT file_name AS source FROM item_sheets),
images AS (SELECT source, unnest(['en', 'fr', 'de', 'es', 'nl']) AS lang
           FROM (SELECT DISTINCT image_id AS source FROM ocr_pages))
SELECT source, NULL AS lang,
       CASE WHEN contains(source, '.') THEN regexp_extract(source, '^(.*)\.[^.]*$', 1) || '_elaborato' || regexp_extract(source, '(\.[^.]*)$', 1)
            ELSE source || '_elaborato' END AS output_name
FROM sheets
UNION ALL
SELECT source, lang,
       'elaborato_2025-12-31/' ||
       CASE WHEN contains(source, '.') THEN regexp_extract(source, '^(.*)\.[^.]*$', 1) || '_' || lang || regexp_extract(source, '(\.[^.]*)$', 1)
            ELSE source || '_' || lang END AS output_name
FROM images
