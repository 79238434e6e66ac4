-- Each series with a running total that never falls.
WITH days AS (
    SELECT country, source, indicator, date AS reported_date, sum(daily_count)::BIGINT AS day_count
    FROM cases_deaths
    WHERE indicator IN ('confirmed cases', 'deaths')
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL AND daily_count IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(day_count) OVER (PARTITION BY country, source, indicator ORDER BY reported_date) AS total FROM days
),
clean AS (
    SELECT *, greatest(0, min(total) OVER (
        PARTITION BY country, source, indicator ORDER BY reported_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ))::BIGINT AS clean_total
    FROM totals
)
SELECT country, source, indicator, reported_date, day_count,
       clean_total - lag(clean_total, 1, 0) OVER (PARTITION BY country, source, indicator ORDER BY reported_date)
           AS clean_count,
       clean_total
FROM clean
