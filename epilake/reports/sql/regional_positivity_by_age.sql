-- Weekly positivity per band of the regions' older share.
WITH cells AS (
    SELECT packed_key, max(number::DECIMAL(5, 2)) AS share
    FROM (SELECT packed_key, trim(regexp_replace(y2019, '[a-z]', '', 'g'), ' ') AS number FROM population_by_age)
    WHERE regexp_full_match(number, '[0-9]{1,2}(\.[0-9]+)?') GROUP BY packed_key
),
older AS (
    SELECT old.packed_key[11:] AS code, (old.share + oldest.share)::DECIMAL(5, 2) AS share_65_plus
    FROM cells AS old JOIN cells AS oldest ON oldest.packed_key = 'PC_Y80_MAX,' || old.packed_key[11:]
    WHERE starts_with(old.packed_key, 'PC_Y65_79,')
)
SELECT year_week, (floor(share_65_plus)::INT // 5) * 5 AS age_band, count(DISTINCT region) AS region_count,
       sum(new_cases)::BIGINT AS new_cases, sum(tests_done)::BIGINT AS tests_done,
       if(sum(tests_done) > 0, 100 * sum(new_cases)::DOUBLE / sum(tests_done), NULL) AS positivity
FROM testing_regional JOIN older ON region = code
WHERE level = 'subnational' AND year_week IS NOT NULL AND new_cases IS NOT NULL AND tests_done IS NOT NULL
GROUP BY 1, 2
