-- Order-line target after upserting every weekly archive in order.
WITH RECURSIVE
--@ lines_live
done AS (SELECT 1)
SELECT * FROM lines_live
