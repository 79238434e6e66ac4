-- Country occupancy with each source's last report carried forward for up to a week.
WITH days AS (
    SELECT country, source, indicator, date, max(value) AS occupancy
    FROM hospital_admissions
    WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') AND isfinite(value) AND value >= 0
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
contributions AS (
    SELECT country, source, indicator, date + later::INT AS reported_date,
           arg_min(occupancy, later) AS occupancy, min(later) AS age
    FROM days, range(8) AS t(later) GROUP BY ALL
)
SELECT country, indicator, reported_date, sum(occupancy) AS occupancy,
       count(*) FILTER (age = 0) AS fresh_sources, count(*) FILTER (age > 0) AS carried_sources
FROM contributions GROUP BY ALL
