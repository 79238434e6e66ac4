-- Each country's weekly tests and positivity once all reports are in.
WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(tests_done, ' *[+-]?[0-9]{1,18} *') THEN trim(tests_done)::BIGINT END AS tests
    FROM testing
),
totals AS (
    SELECT country, year_week[:4]::INT AS label_year, year_week[7:]::INT AS label_week,
           sum(new_cases) AS cases, sum(tests) AS tests
    FROM reports
    WHERE regexp_full_match(year_week, '[0-9]{4}-W[0-9]{1,2}')
      AND country IS NOT NULL AND new_cases IS NOT NULL AND tests IS NOT NULL
    GROUP BY ALL
)
SELECT country, label_year, label_week,
       (SELECT min(date) FROM dim_date WHERE year = label_year AND week_of_year = label_week) AS week_start_date,
       (SELECT max(date) FROM dim_date WHERE year = label_year AND week_of_year = label_week) AS week_end_date,
       cases::BIGINT AS new_cases, try_cast(tests AS BIGINT) AS tests_done,
       if(tests > 0, 100 * cases::DOUBLE / tests, NULL) AS positivity
FROM totals
