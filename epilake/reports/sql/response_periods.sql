-- The unbroken periods of each country's measures.
WITH valid_orders AS (
    SELECT DISTINCT country, response_measure, date_start, coalesce(date_end, DATE '100000-01-01') AS date_end
    FROM country_response
    WHERE country IS NOT NULL AND response_measure IS NOT NULL AND coalesce(date_end, date_start) >= date_start
),
beginnings AS (
    SELECT DISTINCT country, response_measure, date_start, date_start AS period_start
    FROM valid_orders AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM valid_orders AS other
        WHERE other.country = this.country AND other.response_measure = this.response_measure
          AND this.date_start - 1 BETWEEN other.date_start AND other.date_end
    )
)
SELECT country, response_measure, period_start, nullif(max(date_end), DATE '100000-01-01') AS period_end,
       (period_end - period_start + 1)::INT AS day_count, count(*) AS order_count
FROM valid_orders ASOF JOIN beginnings USING (country, response_measure, date_start)
GROUP BY country, response_measure, period_start
