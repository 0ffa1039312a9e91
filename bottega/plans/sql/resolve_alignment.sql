-- Effective alignment: callouts and near-centred titles are centred.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
done AS (SELECT 1)
SELECT * FROM alignment
