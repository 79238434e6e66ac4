-- Each testing source's faulty reports.
WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(tests_done, ' *[+-]?[0-9]{1,18} *') THEN trim(tests_done)::BIGINT END AS tests
    FROM testing
),
computed AS (
    SELECT *, if(population > 0, tests::DOUBLE * 100000 / population, NULL) AS per_people,
           if(tests > 0, new_cases::DOUBLE * 100 / tests, NULL) AS per_tests
    FROM reports
)
SELECT country, testing_data_source, count(*) AS row_count,
       count(tests_done) - count(tests) AS unreadable_tests,
       count(*) FILTER (new_cases > tests) AS cases_above_tests,
       count(per_people) FILTER (
           NOT isfinite(testing_rate) OR abs(testing_rate - per_people) > 0.01 + 0.01 * abs(per_people)
       ) AS wrong_testing_rate,
       count(per_tests) FILTER (
           NOT isfinite(positivity_rate) OR abs(positivity_rate - per_tests) > 0.01 + 0.01 * abs(per_tests)
       ) AS wrong_positivity_rate
FROM computed GROUP BY ALL
