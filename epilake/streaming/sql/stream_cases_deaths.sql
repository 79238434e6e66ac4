-- Each European country's daily totals once all reports are in.
WITH codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
)
SELECT country, country_code_2_digit, date AS reported_date,
       (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
       (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths, count(*) AS report_count
FROM cases_deaths LEFT JOIN codes USING (country)
WHERE continent = 'Europe' AND length(country_code) > 0 GROUP BY ALL
