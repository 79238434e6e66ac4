-- The wide European table rebuilt from the updated reports.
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
),
wide AS (
    SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM merged WHERE continent = 'Europe' AND length(country_code) > 0 GROUP BY ALL
)
SELECT * FROM wide
