-- Each source's weekly national test count against the sum of its regions.
WITH regions AS (
    SELECT country, testing_data_source, year_week, level, region, max(tests_done) AS tests
    FROM testing_regional
    WHERE level IN ('national', 'subnational') AND country IS NOT NULL AND testing_data_source IS NOT NULL
      AND year_week IS NOT NULL AND region IS NOT NULL AND tests_done IS NOT NULL
    GROUP BY ALL
)
SELECT country, testing_data_source, year_week,
       (max(tests) FILTER (level = 'national'))::BIGINT AS national_tests,
       (sum(tests) FILTER (level = 'subnational'))::BIGINT AS regional_tests,
       count(*) FILTER (level = 'subnational') AS region_count, national_tests - regional_tests AS difference,
       CASE WHEN national_tests IS NULL THEN 'no_national' WHEN region_count = 0 THEN 'no_regions'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
FROM regions GROUP BY country, testing_data_source, year_week
