-- The long case reports with every report's latest update applied.
WITH updates AS (
    SELECT DISTINCT * FROM case_updates
    WHERE indicator IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
),
latest AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY country, source, indicator, date ORDER BY received_at DESC, update_id DESC
    ) = 1
),
merged AS (
    SELECT * FROM cases_deaths ANTI JOIN latest USING (country, source, indicator, date)
    UNION ALL BY NAME
    SELECT * FROM latest WHERE withdrawn IS NOT TRUE
)
SELECT country, country_code, continent, population, indicator, daily_count::BIGINT AS daily_count, date, rate_14_day,
       source, update_id
FROM merged
