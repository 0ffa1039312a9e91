-- Volumetric and billable grams of each item.
WITH
--@ items
done AS (SELECT 1)
SELECT file_name, row_no, volumetric_g, billable_g FROM billable
