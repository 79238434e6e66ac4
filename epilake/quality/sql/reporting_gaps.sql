-- The unreported stretches between each source's case counts.
WITH days AS (
    SELECT country, source, date, sum(daily_count)::BIGINT AS day_count
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT country, source, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS gap_days
FROM (SELECT *, lead(date) OVER (PARTITION BY country, source ORDER BY date) AS next_date FROM days)
WHERE next_date - date > 1
