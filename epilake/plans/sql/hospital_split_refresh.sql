-- Where each country's hospital rows go.
WITH routed AS (
    SELECT *, indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') AS is_daily,
           indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k') AS is_weekly
    FROM hospital_admissions
)
SELECT country,
       count(*) FILTER (is_daily) AS daily_inputs,
       count(*) FILTER (is_weekly) AS weekly_inputs,
       count(*) FILTER ((is_daily OR is_weekly) IS NOT TRUE) AS dropped_inputs,
       count(DISTINCT (date, source)) FILTER (is_daily) AS daily_rows,
       count(DISTINCT (year_week, source)) FILTER (is_weekly) AS weekly_rows
FROM routed GROUP BY country
