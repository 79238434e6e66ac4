-- Each feed's week labels with their status.
WITH labelled AS (
    SELECT 'hospital_admissions' AS table_name, year_week, date FROM hospital_admissions
    UNION ALL SELECT 'testing', year_week, NULL FROM testing
    UNION ALL SELECT 'testing_regional', year_week, NULL FROM testing_regional
),
parsed AS (
    SELECT *, try_cast(regexp_extract(year_week, '^([0-9]{4})-W([0-9]{1,2})$', 1) AS INT) AS label_year,
           try_cast(regexp_extract(year_week, '^([0-9]{4})-W([0-9]{1,2})$', 2) AS INT) AS label_week
    FROM labelled
)
SELECT table_name, year_week, label_year, label_week,
       CASE WHEN year_week IS NULL THEN 'missing' WHEN label_year IS NULL THEN 'malformed'
            WHEN EXISTS (SELECT 1 FROM dim_date WHERE year = label_year AND week_of_year = label_week) THEN 'ok'
            ELSE 'unmatched' END AS status,
       count(*) AS row_count,
       count(*) FILTER (isoyear(date) <> label_year OR week(date) <> label_week) AS other_week_rows
FROM parsed GROUP BY table_name, year_week, label_year, label_week
