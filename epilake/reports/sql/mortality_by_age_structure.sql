-- Each country's deaths against its population and its older share.
WITH cells AS (
    SELECT packed_key, max(number::DECIMAL(5, 2)) AS share
    FROM (SELECT packed_key, trim(regexp_replace(y2019, '[a-z]', '', 'g'), ' ') AS number FROM population_by_age)
    WHERE regexp_full_match(number, '[0-9]{1,2}(\.[0-9]+)?') GROUP BY packed_key
),
older AS (
    SELECT old.packed_key[11:] AS code, (old.share + oldest.share)::DECIMAL(5, 2) AS share_65_plus
    FROM cells AS old JOIN cells AS oldest ON oldest.packed_key = 'PC_Y80_MAX,' || old.packed_key[11:]
    WHERE starts_with(old.packed_key, 'PC_Y65_79,')
),
codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
),
people AS (
    SELECT country, max(population) AS population FROM country_lookup WHERE population > 0 GROUP BY country
),
totals AS (
    SELECT country, sum(daily_count)::BIGINT AS deaths
    FROM cases_deaths WHERE indicator = 'deaths' AND daily_count IS NOT NULL GROUP BY country
)
SELECT country, population, share_65_plus, deaths, deaths::DOUBLE * 100000 / population AS deaths_per_100k,
       deaths_per_100k * 100 / nullif(share_65_plus, 0) AS deaths_per_100k_older
FROM totals JOIN codes USING (country) LEFT JOIN people USING (country) LEFT JOIN older ON code = country_code_2_digit
