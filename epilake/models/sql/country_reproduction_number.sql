-- Each country's reproduction number over the week up to each day, from sources with 21 unbroken days.
WITH days AS (
    SELECT country, source, date, greatest(sum(daily_count), 0)::BIGINT AS cases
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
      AND daily_count IS NOT NULL
    GROUP BY ALL
),
serial_interval AS (
    SELECT delay::INTEGER AS delay, density / sum(density) OVER () AS share
    FROM (
        SELECT delay, pow(delay, pow(4.7 / 2.9, 2) - 1) * exp(-delay * 4.7 / pow(2.9, 2)) AS density
        FROM range(1, 15) AS t(delay)
    )
),
pressures AS (
    SELECT country, source, date + delay AS date, sum(cases * share) AS pressure
    FROM days, serial_interval GROUP BY 1, 2, 3
),
weeks AS (
    SELECT country, date, sum(cases) OVER week AS week_cases, sum(pressure) OVER week AS week_pressure
    FROM days LEFT JOIN pressures USING (country, source, date)
    WINDOW week AS (PARTITION BY country, source ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
    QUALIFY count(*) OVER (PARTITION BY country, source ORDER BY date RANGE INTERVAL 20 DAYS PRECEDING) = 21
),
posteriors AS (
    SELECT country, date AS reported_date, count(*) AS source_count, sum(week_cases)::BIGINT AS week_cases,
           (1 + sum(week_cases)) / (0.2 + sum(week_pressure)) AS reproduction_number,
           1 / (9 * (1 + sum(week_cases))) AS spread
    FROM weeks GROUP BY country, date
)
SELECT * EXCLUDE (spread), reproduction_number * pow(1 - spread - 1.96 * sqrt(spread), 3) AS low,
       reproduction_number * pow(1 - spread + 1.96 * sqrt(spread), 3) AS high
FROM posteriors
