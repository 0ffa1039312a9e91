-- Actual weight in grams of each item, units ignored, blank or bad values 0.
WITH
--@ items
done AS (SELECT 1)
SELECT file_name, row_no, PESO_G FROM parcels
