-- The testing reports labelled 2020-W01 with that week's dates.
WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(tests_done, ' *[+-]?[0-9]{1,18} *') THEN trim(tests_done)::BIGINT END AS tests
    FROM testing
)
SELECT country, testing_data_source, year_week, new_cases::BIGINT AS new_cases, tests AS tests_done,
       (SELECT min(date) FROM dim_date WHERE year = 2020 AND week_of_year = 1) AS reported_week_start_date,
       (SELECT max(date) FROM dim_date WHERE year = 2020 AND week_of_year = 1) AS reported_week_end_date
FROM reports WHERE year_week = '2020-W01'
