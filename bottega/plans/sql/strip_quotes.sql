-- Article names without double quotes at either end.
SELECT id, trim(name, '"') AS nome FROM article_rows
