-- Live movements plus history movements whose six-part key the live table lacks.
WITH RECURSIVE
--@ lookups
--@ movements_clean
--@ moves_live
--@ moves_merged
done AS (SELECT 1)
SELECT * FROM moves_merged
