-- Live order lines plus history lines whose key the live table lacks.
WITH RECURSIVE
--@ lines_live
--@ lines_merged
done AS (SELECT 1)
SELECT * FROM lines_merged
