-- Daily counts far from the median of the days around them.
WITH days AS (
    SELECT country, source, date, sum(daily_count)::BIGINT AS day_count
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT country, source, date AS reported_date, day_count, median(day_count::DOUBLE) OVER nearby AS median_count,
       mad(day_count::DOUBLE) OVER nearby AS deviation
FROM days
WINDOW nearby AS (
    PARTITION BY country, source ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING
)
QUALIFY count(*) OVER nearby >= 8 AND abs(day_count - median_count) > 6 * greatest(deviation, 1)
