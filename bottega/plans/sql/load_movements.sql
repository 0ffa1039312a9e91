-- Stock-movement target after cleaning, enriching and upserting every weekly archive in order.
WITH RECURSIVE
--@ lookups
--@ movements_clean
--@ moves_live
done AS (SELECT 1)
SELECT * FROM moves_live
