-- Three package sides read from each item's size text.
WITH
--@ items
done AS (SELECT 1)
SELECT file_name, row_no, d1, d2, d3 FROM parcels
