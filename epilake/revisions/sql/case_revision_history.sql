-- Every version of each corrected report.
WITH updates AS (
    SELECT DISTINCT * FROM case_updates
    WHERE indicator IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
)
SELECT update_id, country, source, indicator, date AS reported_date, (row_number() OVER report)::INT AS version,
       received_at AS valid_from, lead(received_at) OVER report AS valid_to, withdrawn IS TRUE AS withdrawn,
       figure AS daily_count, figure - lag(figure) OVER report AS count_change
FROM (SELECT *, if(withdrawn, NULL, daily_count)::BIGINT AS figure FROM updates)
WINDOW report AS (PARTITION BY country, source, indicator, date ORDER BY received_at, update_id)
