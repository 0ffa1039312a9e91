-- Article target after loading the one snapshot with trimmed strings.
WITH
--@ articles
done AS (SELECT 1)
SELECT * FROM articles_loaded
