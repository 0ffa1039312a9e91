-- Ordered corrections of each correction reply; offsets default to 0.
WITH
--@ corrections
done AS (SELECT 1)
SELECT * FROM corrections
