-- Final text, offsets and protected words per image, language and block.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
done AS (SELECT 1)
SELECT image_id, lang, id, testo, offset_x_pct, offset_y_pct, protected FROM corrected
