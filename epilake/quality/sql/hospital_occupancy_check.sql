-- Each hospital source's days with a negative occupancy, or with intensive care above the whole hospital.
WITH days AS (
    SELECT country, source, date, bool_or(value < 0) AS is_negative,
           max(value) FILTER (value >= 0 AND indicator LIKE '%ICU%')
               > max(value) FILTER (value >= 0 AND indicator LIKE '%hospital%') AS is_inverted
    FROM hospital_admissions
    WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') AND isfinite(value)
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT country, source, count(*) AS days_reported, count(*) FILTER (is_negative) AS negative_days,
       count(*) FILTER (is_inverted) AS icu_above_hospital_days,
       max(date) FILTER (is_negative OR is_inverted) AS last_faulty_date
FROM days GROUP BY ALL
