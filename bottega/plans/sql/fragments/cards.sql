-- Long rate cards: per card its newest valid reply, one row per element and lane of the card's schema.
card_lanes AS (
  SELECT * FROM (VALUES
    ('IT_DE_A', 0, 'UK_GBP'),
    ('IT_DE_A', 1, 'CEP_EUR'),
    ('IT_DE_A', 2, 'DE_EUR'),
    ('IT_DE_A', 3, 'FR_EUR'),
    ('IT_DE_A', 4, 'IT_EUR'),
    ('IT_DE_A', 5, 'ES_EUR'),
    ('IT_DE_A', 6, 'NL_EUR'),
    ('IT_DE_A', 7, 'SE_SEK'),
    ('IT_DE_A', 8, 'PL_PLN'),
    ('IT_DE_A', 9, 'BE_EUR'),
    ('IT_DE_B', 0, 'UK_GBP'),
    ('IT_DE_B', 1, 'CEP_EUR'),
    ('IT_DE_B', 2, 'DE_EUR'),
    ('IT_DE_B', 3, 'FR_EUR'),
    ('IT_DE_B', 4, 'IT_EUR'),
    ('IT_DE_B', 5, 'ES_EUR'),
    ('IT_DE_B', 6, 'NL_EUR'),
    ('IT_DE_B', 7, 'PL_PLN'),
    ('IT_DE_B', 8, 'BE_EUR'),
    ('IT_DE_B', 9, 'SE_SEK'),
    ('FR_SP_A', 0, 'CEP_IT_ES_FR_EUR'),
    ('FR_SP_A', 1, 'DE_EUR'),
    ('FR_SP_A', 2, 'NL_BE_EUR'),
    ('FR_SP_A', 3, 'SE_SEK'),
    ('FR_SP_A', 4, 'PL_PLN'),
    ('FR_SP_A', 5, 'UK_to_DE_FR_IT_ES_EUR'),
    ('FR_SP_A', 6, 'UK_to_NL_EUR'),
    ('FR_SP_A', 7, 'UK_to_SE_SEK'),
    ('FR_SP_A', 8, 'DE_FR_IT_ES_to_UK_GBP'),
    ('FR_SP_B', 0, 'CEP_EUR'),
    ('FR_SP_B', 1, 'DE_EUR'),
    ('FR_SP_B', 2, 'FR_EUR'),
    ('FR_SP_B', 3, 'IT_EUR'),
    ('FR_SP_B', 4, 'ES_EUR'),
    ('FR_SP_B', 5, 'NL_BE_EUR'),
    ('FR_SP_B', 6, 'PL_PLN'),
    ('FR_SP_B', 7, 'SE_SEK'),
    ('FR_SP_B', 8, 'DE_FR_IT_ES_to_UK_GBP'),
    ('FR_SP_B', 9, 'UK_to_DE_FR_IT_ES_EUR'),
    ('FR_SP_B', 10, 'UK_to_NL_BE_EUR'),
    ('FR_SP_B', 11, 'UK_to_SE_SEK'),
    ('FR_SP_B', 12, 'UK_to_DE_FR_IT_ES_GBP')) t(card, lane_pos, lane)),
chosen_replies AS (
  SELECT card, arg_max(reply_id, (received_at, reply_id)) AS reply_id FROM rate_replies GROUP BY card),
cards AS (
  SELECT r.card, r.source_file, r.row_pos, regexp_replace(regexp_extract(r.dimensioni, '^[^:≤<]*', 0), '^[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS classe,
         CAST(floor(CASE WHEN contains(lower(replace(r.peso, ',', '.')), 'kg') THEN TRY_CAST(nullif(regexp_extract(replace(r.peso, ',', '.'), '[0-9]+(?:[.][0-9]+)?', 0), '') AS DECIMAL(30,6)) * 1000 ELSE TRY_CAST(nullif(regexp_extract(replace(r.peso, ',', '.'), '[0-9]+(?:[.][0-9]+)?', 0), '') AS DECIMAL(30,6)) END) AS BIGINT) AS band_g, l.lane,
         CASE WHEN json_type(r.e, '$.' || l.lane) IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'FLOAT', 'DOUBLE', 'DECIMAL', 'HUGEINT')
              THEN CAST(json_extract(r.e, '$.' || l.lane) AS DOUBLE) END AS price,
         CASE WHEN json_type(r.e, '$.incremento_' || l.lane) IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'FLOAT', 'DOUBLE', 'DECIMAL', 'HUGEINT')
              THEN CAST(json_extract(r.e, '$.incremento_' || l.lane) AS DOUBLE) END AS increment
  FROM rate_rows r JOIN chosen_replies c USING (card, reply_id) JOIN card_lanes l USING (card)),
