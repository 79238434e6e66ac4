-- Each week's bounds by calendar year beside those of the ISO week with the same numbers.
WITH weeks AS (
    SELECT year, week_of_year, min(date) AS reported_week_start_date, max(date) AS reported_week_end_date,
           count(*) AS day_count
    FROM dim_date GROUP BY ALL
)
SELECT *,
       (SELECT min(date) FROM dim_date WHERE year_week = weeks.year * 100 + weeks.week_of_year) AS iso_start_date,
       (SELECT max(date) FROM dim_date WHERE year_week = weeks.year * 100 + weeks.week_of_year) AS iso_end_date,
       count(*) OVER () AS week_count
FROM weeks
