-- The number and lateness of distinct updates per day of receipt and country.
SELECT received_at::DATE AS received_date, country, count(*) AS update_count,
       count(*) FILTER (withdrawn) AS withdrawals, count(*) FILTER (delay > 7) AS late_updates,
       avg(delay) AS mean_delay, max(delay)::INT AS max_delay
FROM (SELECT DISTINCT ON (update_id) *, received_at::DATE - date AS delay FROM case_updates)
GROUP BY ALL
