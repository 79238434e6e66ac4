-- Each country's 2019 age shares.
WITH cells AS (
    SELECT replace(string_split(packed_key, ',')[1], 'PC_', '') AS age_group, string_split(packed_key, ',')[2] AS code,
           trim(regexp_replace(y2019, '[a-z]', '', 'g'), ' ') AS number
    FROM population_by_age
),
shares AS (
    SELECT age_group, code,
           CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(try_cast(number AS DECIMAL(30, 2)) AS DECIMAL(4, 2)) END AS share
    FROM cells
),
countries AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit,
           max(country_code_3_digit) AS country_code_3_digit, max(population) AS population
    FROM country_lookup WHERE country IS NOT NULL GROUP BY country
)
SELECT country, country_code_2_digit, country_code_3_digit,
       (sum(share) FILTER (age_group = 'Y0_14'))::DECIMAL(14, 2) AS age_group_0_14,
       (sum(share) FILTER (age_group = 'Y15_24'))::DECIMAL(14, 2) AS age_group_15_24,
       (sum(share) FILTER (age_group = 'Y25_49'))::DECIMAL(14, 2) AS age_group_25_49,
       (sum(share) FILTER (age_group = 'Y50_64'))::DECIMAL(14, 2) AS age_group_50_64,
       (sum(share) FILTER (age_group = 'Y65_79'))::DECIMAL(14, 2) AS age_group_65_79,
       (sum(share) FILTER (age_group = 'Y80_MAX'))::DECIMAL(14, 2) AS age_group_80_max
FROM shares JOIN countries ON code = country_code_2_digit GROUP BY ALL
