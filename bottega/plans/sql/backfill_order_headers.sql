-- Live order headers plus history headers whose order number the live table lacks.
WITH RECURSIVE
--@ heads_live
--@ heads_merged
done AS (SELECT 1)
SELECT * FROM heads_merged
