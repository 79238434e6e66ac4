-- Every indicator of the long tables and what the refresh does with it.
WITH reports AS (
    SELECT 'cases_deaths' AS table_name, indicator, date, indicator IN ('confirmed cases', 'deaths') AS used
    FROM cases_deaths
    UNION ALL
    SELECT 'hospital_admissions', indicator, date, indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
           OR indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
    FROM hospital_admissions
)
SELECT table_name, indicator, coalesce(replace(indicator, ' ', '_'), 'null') AS column_name,
       count(*) OVER (
           PARTITION BY table_name, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) > 1 AS name_clash,
       coalesce(bool_or(used), false) AS is_used, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM reports GROUP BY table_name, indicator
