-- Each source's daily cases with the measures in force.
WITH days AS (
    SELECT country, source, date, sum(daily_count)::BIGINT AS day_count
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
valid_orders AS (
    SELECT DISTINCT country, response_measure, date_start, coalesce(date_end, DATE '100000-01-01') AS date_end
    FROM country_response
    WHERE country IS NOT NULL AND response_measure IS NOT NULL AND coalesce(date_end, date_start) >= date_start
),
in_force AS (
    SELECT country, date, count(DISTINCT response_measure) AS measure_count,
           string_agg(DISTINCT response_measure, '|' ORDER BY response_measure) AS measures
    FROM (SELECT DISTINCT country, date FROM days) JOIN valid_orders USING (country)
    WHERE date BETWEEN date_start AND date_end GROUP BY ALL
)
SELECT country, source, date AS reported_date, day_count, coalesce(measure_count, 0)::INT AS measure_count, measures
FROM days LEFT JOIN in_force USING (country, date)
