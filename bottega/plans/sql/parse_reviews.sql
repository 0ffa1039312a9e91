-- Status and reason of each review reply.
WITH
--@ reviews
done AS (SELECT 1)
SELECT * FROM reviews
