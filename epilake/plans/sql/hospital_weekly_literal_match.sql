-- Weekly hospital admissions, dated only where the label has no leading zero.
WITH weekly AS (
    SELECT country, year_week, source,
           sum(value) FILTER (indicator LIKE '%ICU%') AS weekly_new_icu_admissions_per_100k,
           sum(value) FILTER (indicator LIKE '%hospital%') AS weekly_new_hospital_admissions_per_100k
    FROM hospital_admissions
    WHERE indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
    GROUP BY ALL
),
weeks AS (
    SELECT year || '-W' || week_of_year AS label, min(date) AS first_day, max(date) AS last_day
    FROM dim_date GROUP BY label
)
SELECT country, year_week AS reported_year_week, first_day AS reported_week_start_date,
       last_day AS reported_week_end_date, source,
       weekly_new_icu_admissions_per_100k, weekly_new_hospital_admissions_per_100k
FROM weekly LEFT JOIN weeks ON year_week = label
