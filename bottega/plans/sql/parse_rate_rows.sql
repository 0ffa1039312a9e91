-- Typed rows of each rate-card reply: one row per element (malformed replies give one row with the body as
-- corrupt); lanes map the card's lane names to numbers, and non-numeric lane values are listed in corrupt.
WITH
--@ rate_rows
lane_names AS (
  SELECT * FROM (VALUES
    ('IT_DE_A', 0, 'UK_GBP'),
    ('IT_DE_A', 1, 'incremento_UK_GBP'),
    ('IT_DE_A', 2, 'CEP_EUR'),
    ('IT_DE_A', 3, 'incremento_CEP_EUR'),
    ('IT_DE_A', 4, 'DE_EUR'),
    ('IT_DE_A', 5, 'incremento_DE_EUR'),
    ('IT_DE_A', 6, 'FR_EUR'),
    ('IT_DE_A', 7, 'incremento_FR_EUR'),
    ('IT_DE_A', 8, 'IT_EUR'),
    ('IT_DE_A', 9, 'incremento_IT_EUR'),
    ('IT_DE_A', 10, 'ES_EUR'),
    ('IT_DE_A', 11, 'incremento_ES_EUR'),
    ('IT_DE_A', 12, 'NL_EUR'),
    ('IT_DE_A', 13, 'incremento_NL_EUR'),
    ('IT_DE_A', 14, 'SE_SEK'),
    ('IT_DE_A', 15, 'incremento_SE_SEK'),
    ('IT_DE_A', 16, 'PL_PLN'),
    ('IT_DE_A', 17, 'incremento_PL_PLN'),
    ('IT_DE_A', 18, 'BE_EUR'),
    ('IT_DE_A', 19, 'incremento_BE_EUR'),
    ('IT_DE_B', 0, 'UK_GBP'),
    ('IT_DE_B', 1, 'incremento_UK_GBP'),
    ('IT_DE_B', 2, 'CEP_EUR'),
    ('IT_DE_B', 3, 'incremento_CEP_EUR'),
    ('IT_DE_B', 4, 'DE_EUR'),
    ('IT_DE_B', 5, 'incremento_DE_EUR'),
    ('IT_DE_B', 6, 'FR_EUR'),
    ('IT_DE_B', 7, 'incremento_FR_EUR'),
    ('IT_DE_B', 8, 'IT_EUR'),
    ('IT_DE_B', 9, 'incremento_IT_EUR'),
    ('IT_DE_B', 10, 'ES_EUR'),
    ('IT_DE_B', 11, 'incremento_ES_EUR'),
    ('IT_DE_B', 12, 'NL_EUR'),
    ('IT_DE_B', 13, 'incremento_NL_EUR'),
    ('IT_DE_B', 14, 'PL_PLN'),
    ('IT_DE_B', 15, 'incremento_PL_PLN'),
    ('IT_DE_B', 16, 'BE_EUR'),
    ('IT_DE_B', 17, 'incremento_BE_EUR'),
    ('IT_DE_B', 18, 'SE_SEK'),
    ('IT_DE_B', 19, 'incremento_SE_SEK'),
    ('FR_SP_A', 0, 'CEP_IT_ES_FR_EUR'),
    ('FR_SP_A', 1, 'incremento_CEP_IT_ES_FR_EUR'),
    ('FR_SP_A', 2, 'DE_EUR'),
    ('FR_SP_A', 3, 'incremento_DE_EUR'),
    ('FR_SP_A', 4, 'NL_BE_EUR'),
    ('FR_SP_A', 5, 'incremento_NL_BE_EUR'),
    ('FR_SP_A', 6, 'SE_SEK'),
    ('FR_SP_A', 7, 'incremento_SE_SEK'),
    ('FR_SP_A', 8, 'PL_PLN'),
    ('FR_SP_A', 9, 'incremento_PL_PLN'),
    ('FR_SP_A', 10, 'UK_to_DE_FR_IT_ES_EUR'),
    ('FR_SP_A', 11, 'incremento_UK_to_DE_FR_IT_ES_EUR'),
    ('FR_SP_A', 12, 'UK_to_NL_EUR'),
    ('FR_SP_A', 13, 'incremento_UK_to_NL_EUR'),
    ('FR_SP_A', 14, 'UK_to_SE_SEK'),
    ('FR_SP_A', 15, 'incremento_UK_to_SE_SEK'),
    ('FR_SP_A', 16, 'DE_FR_IT_ES_to_UK_GBP'),
    ('FR_SP_A', 17, 'incremento_DE_FR_IT_ES_to_UK_GBP'),
    ('FR_SP_B', 0, 'CEP_EUR'),
    ('FR_SP_B', 1, 'incremento_CEP_EUR'),
    ('FR_SP_B', 2, 'DE_EUR'),
    ('FR_SP_B', 3, 'incremento_DE_EUR'),
    ('FR_SP_B', 4, 'FR_EUR'),
    ('FR_SP_B', 5, 'incremento_FR_EUR'),
    ('FR_SP_B', 6, 'IT_EUR'),
    ('FR_SP_B', 7, 'incremento_IT_EUR'),
    ('FR_SP_B', 8, 'ES_EUR'),
    ('FR_SP_B', 9, 'incremento_ES_EUR'),
    ('FR_SP_B', 10, 'NL_BE_EUR'),
    ('FR_SP_B', 11, 'incremento_NL_BE_EUR'),
    ('FR_SP_B', 12, 'PL_PLN'),
    ('FR_SP_B', 13, 'incremento_PL_PLN'),
    ('FR_SP_B', 14, 'SE_SEK'),
    ('FR_SP_B', 15, 'incremento_SE_SEK'),
    ('FR_SP_B', 16, 'DE_FR_IT_ES_to_UK_GBP'),
    ('FR_SP_B', 17, 'incremento_DE_FR_IT_ES_to_UK_GBP'),
    ('FR_SP_B', 18, 'UK_to_DE_FR_IT_ES_EUR'),
    ('FR_SP_B', 19, 'incremento_UK_to_DE_FR_IT_ES_EUR'),
    ('FR_SP_B', 20, 'UK_to_NL_BE_EUR'),
    ('FR_SP_B', 21, 'incremento_UK_to_NL_BE_EUR'),
    ('FR_SP_B', 22, 'UK_to_SE_SEK'),
    ('FR_SP_B', 23, 'incremento_UK_to_SE_SEK'),
    ('FR_SP_B', 24, 'UK_to_DE_FR_IT_ES_GBP'),
    ('FR_SP_B', 25, 'incremento_UK_to_DE_FR_IT_ES_GBP')) t(card, lane_pos, lane)),
typed AS (
  SELECT r.reply_id, r.card, r.row_pos, r.dimensioni, r.peso, l.lane_pos, l.lane,
         CASE WHEN json_type(r.e, '$.' || l.lane) IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'FLOAT', 'DOUBLE', 'DECIMAL', 'HUGEINT') THEN CAST(json_extract(r.e, '$.' || l.lane) AS DOUBLE) END AS v,
         CASE WHEN json_type(r.e, '$.' || l.lane) IS NOT NULL AND json_type(r.e, '$.' || l.lane) <> 'NULL'
                   AND json_type(r.e, '$.' || l.lane) NOT IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'FLOAT', 'DOUBLE', 'DECIMAL', 'HUGEINT')
              THEN json_extract_string(r.e, '$.' || l.lane) END AS bad
  FROM rate_rows r LEFT JOIN lane_names l USING (card)),
parsed AS (
  SELECT reply_id, card, row_pos, dimensioni, peso,
         CASE WHEN count(lane) > 0 THEN map_from_entries(list({'k': lane, 'v': v} ORDER BY lane_pos) FILTER (WHERE lane IS NOT NULL)) END AS lanes,
         nullif(string_agg(bad, ', ' ORDER BY lane_pos), '') AS corrupt
  FROM typed GROUP BY reply_id, card, row_pos, dimensioni, peso)
SELECT reply_id, card, row_pos, dimensioni, peso, lanes, corrupt FROM parsed
UNION ALL
SELECT reply_id, subject AS card, NULL AS row_pos, NULL AS dimensioni, NULL AS peso, NULL AS lanes, body AS corrupt
FROM model_replies
WHERE task = 'rate_rows'
  AND NOT CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.righe') = 'ARRAY', false) ELSE false END
