-- Days whose published 14-day rate disagrees with the source's own counts.
WITH days AS (
    SELECT country, source, indicator, date, max(daily_count) AS day_count,
           max(population) FILTER (population > 0) AS population,
           max(rate_14_day) FILTER (isfinite(rate_14_day)) AS published_rate
    FROM cases_deaths
    WHERE indicator IN ('confirmed cases', 'deaths') AND daily_count IS NOT NULL
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY country, source, indicator, date
),
fortnights AS (
    SELECT *, (sum(day_count) OVER fortnight)::BIGINT AS count_14_day, count(*) OVER fortnight AS reported
    FROM days
    WINDOW fortnight AS (PARTITION BY country, source, indicator ORDER BY date RANGE INTERVAL 13 DAY PRECEDING)
)
SELECT country, source, indicator, date AS reported_date, count_14_day, published_rate,
       count_14_day::DOUBLE * 100000 / population AS computed_rate
FROM fortnights WHERE reported = 14 AND abs(published_rate - computed_rate) > 0.01 + 0.01 * abs(computed_rate)
