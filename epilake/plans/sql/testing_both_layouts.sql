-- Both testing feeds in one table, dated by whole ISO weeks.
WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(tests_done, ' *[+-]?[0-9]{1,18} *') THEN trim(tests_done)::BIGINT END AS tests
    FROM testing
),
combined AS (
    SELECT 'testing' AS layout, * EXCLUDE (tests_done) FROM reports
    UNION ALL BY NAME
    SELECT 'testing_regional' AS layout, * EXCLUDE (tests_done), tests_done AS tests FROM testing_regional
),
codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
),
weeks AS (
    SELECT label, min(date) AS week_start_date, max(date) AS week_end_date
    FROM dim_date, unnest([printf('%04d-W%d', year_week // 100, year_week % 100),
                           printf('%04d-W%02d', year_week // 100, year_week % 100)]) AS t(label)
    GROUP BY label
)
SELECT layout, country, country_code_2_digit, year_week, week_start_date, week_end_date, level, region, region_name,
       new_cases::BIGINT AS new_cases, tests AS tests_done, population, testing_rate, positivity_rate,
       testing_data_source
FROM combined LEFT JOIN codes USING (country) LEFT JOIN weeks ON year_week = label
