-- Each report's latest update, unless that withdraws it.
WITH updates AS (
    SELECT DISTINCT * FROM case_updates
    WHERE indicator IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
),
latest AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY country, source, indicator, date ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT country, source, indicator, date AS reported_date, update_id, received_at, daily_count::BIGINT AS daily_count
FROM latest WHERE withdrawn IS NOT TRUE
