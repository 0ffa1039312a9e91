-- Order-header target after upserting every weekly archive in order.
WITH RECURSIVE
--@ heads_live
done AS (SELECT 1)
SELECT * FROM heads_live
