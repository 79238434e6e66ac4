-- The European case reports as the raw CSV table gives them.
SELECT nullif(country, '') AS country, country_code AS country_code_3_digit, population,
       nullif(indicator, '') AS indicator, daily_count::BIGINT AS daily_count, date AS reported_date,
       nullif(source, '') AS source
FROM cases_deaths WHERE continent = 'Europe' AND length(country_code) > 0
