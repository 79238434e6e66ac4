-- Each source's runs of days with a published rate of 500 or more.
WITH high AS (
    SELECT country, source, date, max(rate_14_day) AS rate,
           date - lag(date) OVER (PARTITION BY country, source ORDER BY date) > 1 AS starts_run
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND isfinite(rate_14_day)
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY country, source, date HAVING rate >= 500
)
SELECT country, source, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS day_count,
       max(rate) AS peak_rate, first(date ORDER BY rate DESC, date) AS peak_date
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY country, source ORDER BY date) AS run FROM high)
GROUP BY country, source, run
