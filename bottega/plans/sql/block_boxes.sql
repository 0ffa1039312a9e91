-- Bounding box and first-word colour of each logical block.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
done AS (SELECT 1)
SELECT * FROM boxes
