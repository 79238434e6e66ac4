-- Reports whose figure changed after New Year 2021.
WITH updates AS (
    SELECT DISTINCT * FROM case_updates
    WHERE indicator IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
),
figures AS (
    SELECT country, source, indicator, date, received_at, update_id, if(withdrawn, NULL, daily_count)::BIGINT AS figure
    FROM updates
    UNION ALL
    SELECT country, source, indicator, date, TIMESTAMP '-infinity', 0, sum(daily_count)::BIGINT
    FROM cases_deaths GROUP BY country, source, indicator, date
),
compared AS (
    SELECT country, source, indicator, date AS reported_date,
           last(figure ORDER BY received_at, update_id) FILTER (received_at < TIMESTAMP '2021-01-01') AS old_count,
           last(figure ORDER BY received_at, update_id) AS new_count
    FROM figures GROUP BY ALL
)
SELECT *, CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM compared WHERE old_count IS DISTINCT FROM new_count
