-- The weekly testing table.
WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(tests_done, ' *[+-]?[0-9]{1,18} *') THEN trim(tests_done)::BIGINT END AS tests
    FROM testing
),
countries AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit,
           max(country_code_3_digit) AS country_code_3_digit, max(population) AS population
    FROM country_lookup WHERE country IS NOT NULL GROUP BY country
),
weeks AS (
    SELECT label AS year_week, min(date) AS first_day, max(date) AS last_day
    FROM dim_date, unnest([printf('%04d-W%d', year, week_of_year),
                           printf('%04d-W%02d', year, week_of_year)]) AS t(label)
    GROUP BY label
)
SELECT country, year_week, new_cases::BIGINT AS new_cases, tests AS tests_done, reports.population, testing_rate,
       positivity_rate, testing_data_source, country_code_2_digit, country_code_3_digit,
       first_day AS reported_week_start_date, last_day AS reported_week_end_date
FROM reports LEFT JOIN countries USING (country) LEFT JOIN weeks USING (year_week)
