-- Per image and language, the attempt at which the review loop stops, and why.
WITH
--@ reviews
--@ corrections
fixed AS (SELECT DISTINCT image_id, lang, attempt FROM corrections),
reasons AS (
  SELECT r.image_id, r.lang, r.attempt,
         CASE WHEN r.status = 'ok' THEN 'approved'
              WHEN r.attempt >= 3 THEN 'max_attempts'
              WHEN f.attempt IS NULL THEN 'no_corrections' END AS reason
  FROM reviews r LEFT JOIN fixed f USING (image_id, lang, attempt))
SELECT image_id, lang,
       CAST(coalesce(min(attempt) FILTER (WHERE reason IS NOT NULL), max(attempt)) AS INT) AS final_attempt,
       coalesce(arg_min(reason, attempt) FILTER (WHERE reason IS NOT NULL), 'incomplete') AS reason
FROM reasons GROUP BY image_id, lang
