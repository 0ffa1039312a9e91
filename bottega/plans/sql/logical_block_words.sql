-- OCR words of each logical block, in source-block then token order.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
done AS (SELECT 1)
SELECT * FROM words
