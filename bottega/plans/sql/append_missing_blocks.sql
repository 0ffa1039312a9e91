-- Left-aligned callout blocks added per language for OCR blocks the grouping missed.
WITH
--@ ocr
--@ logical
--@ reviews
--@ corrections
--@ translations
--@ outcomes
--@ words
done AS (SELECT 1)
SELECT image_id, lang, id, id_ocr_mancante, ruolo, allineamento, testo FROM appended
