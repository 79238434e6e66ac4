-- Each series' seven-day average, running total and change on the week before.
WITH days AS (
    SELECT country, source, indicator, date, sum(daily_count)::BIGINT AS day_count
    FROM cases_deaths
    WHERE indicator IN ('confirmed cases', 'deaths') AND daily_count IS NOT NULL
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT today.country, today.source, today.indicator, today.date AS reported_date, today.day_count,
       avg(today.day_count) OVER (series RANGE INTERVAL 6 DAY PRECEDING) AS average_7_day,
       (sum(today.day_count) OVER series)::BIGINT AS running_total, today.day_count - earlier.day_count AS week_change
FROM days AS today LEFT JOIN days AS earlier
  ON earlier.country = today.country AND earlier.source = today.source AND earlier.indicator = today.indicator
 AND earlier.date = today.date - 7
WINDOW series AS (PARTITION BY today.country, today.source, today.indicator ORDER BY today.date)
