-- Cases, deaths, tests and positivity per country and week.
WITH counts AS (
    SELECT country, year_week,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM cases_deaths JOIN (SELECT DISTINCT date, year_week FROM dim_date) USING (date)
    WHERE indicator IN ('confirmed cases', 'deaths') GROUP BY ALL
),
reports AS (
    SELECT *, CASE WHEN regexp_full_match(tests_done, ' *[+-]?[0-9]{1,18} *') THEN trim(tests_done)::BIGINT END AS tests
    FROM testing
),
weeks AS (
    SELECT DISTINCT label, year_week
    FROM dim_date, unnest([printf('%04d-W%d', year_week // 100, year_week % 100),
                           printf('%04d-W%02d', year_week // 100, year_week % 100)]) AS t(label)
),
tested AS (
    SELECT country, weeks.year_week, sum(tests) AS all_tests, sum(new_cases) FILTER (tests IS NOT NULL) AS paired_cases,
           sum(tests) FILTER (new_cases IS NOT NULL) AS paired_tests
    FROM reports JOIN weeks ON reports.year_week = label GROUP BY ALL
)
SELECT country, year_week, confirmed_cases, deaths, try_cast(all_tests AS BIGINT) AS tests_done,
       if(paired_tests > 0, 100 * paired_cases::DOUBLE / paired_tests, NULL) AS positivity
FROM counts FULL JOIN tested USING (country, year_week) WHERE country IS NOT NULL
