-- Each hospital source's latest and greatest occupancy.
WITH days AS (
    SELECT country, source, indicator, date, max(value) AS occupancy
    FROM hospital_admissions
    WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') AND isfinite(value) AND value >= 0
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT country, source, indicator, max(date) AS latest_date, first(occupancy ORDER BY date DESC) AS latest_value,
       first(date ORDER BY occupancy DESC, date) AS peak_date, max(occupancy) AS peak_value,
       latest_value / nullif(peak_value, 0) AS share_of_peak, count(*) AS days_reported
FROM days GROUP BY country, source, indicator
