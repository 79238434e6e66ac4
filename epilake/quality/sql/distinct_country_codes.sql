-- The numbered two-letter codes of the cases and deaths table.
WITH codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
)
SELECT country_code_2_digit, row_number() OVER (ORDER BY country_code_2_digit NULLS FIRST)::INT AS position
FROM cases_deaths LEFT JOIN codes USING (country)
WHERE continent = 'Europe' AND length(country_code) > 0 GROUP BY country_code_2_digit
