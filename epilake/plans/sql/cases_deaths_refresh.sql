-- The wide European cases and deaths table, stamped with today's date.
WITH wide AS (
    SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM cases_deaths WHERE continent = 'Europe' AND length(country_code) > 0 GROUP BY ALL
),
codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
)
SELECT country, country_code_2_digit, country_code_3_digit, population, source, reported_date, confirmed_cases, deaths,
       current_date AS creat_dt
FROM wide LEFT JOIN codes USING (country)
