-- Article text without ASCII control characters other than tab, LF and CR.
SELECT id,
       regexp_replace(name, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS name,
       regexp_replace(description, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS description,
       regexp_replace(short_description, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS short_description
FROM article_rows
