-- A census of the columns of the five raw tables.
WITH declared AS (
    SELECT 'cases_deaths' AS table_name, column_name, row_number() OVER () AS position,
           (SELECT count(*) FROM cases_deaths) AS row_count
    FROM (DESCRIBE cases_deaths)
    UNION ALL
    SELECT 'country_response' AS table_name, column_name, row_number() OVER () AS position,
           (SELECT count(*) FROM country_response) AS row_count
    FROM (DESCRIBE country_response)
    UNION ALL
    SELECT 'hospital_admissions' AS table_name, column_name, row_number() OVER () AS position,
           (SELECT count(*) FROM hospital_admissions) AS row_count
    FROM (DESCRIBE hospital_admissions)
    UNION ALL
    SELECT 'testing' AS table_name, column_name, row_number() OVER () AS position,
           (SELECT count(*) FROM testing_regional) AS row_count
    FROM (DESCRIBE testing_regional)
    UNION ALL
    SELECT 'dim_date' AS table_name, column_name, row_number() OVER () AS position,
           (SELECT count(*) FROM dim_date) AS row_count
    FROM (DESCRIBE dim_date)
),
cells AS (
    SELECT 'cases_deaths' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cases_deaths) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'country_response' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM country_response) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hospital_admissions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hospital_admissions) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'testing' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM testing_regional) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, position::INT AS position, row_count,
       count(cell) AS filled_count,
       count(DISTINCT if(cell = '-0.0' AND column_name SIMILAR TO '.*rate.*|value', '0.0', cell)) AS distinct_count
FROM declared LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (table_name, column_name)
GROUP BY ALL
