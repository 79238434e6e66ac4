-- Case reports that have more than one row.
SELECT country, source, indicator, date AS reported_date, count(*) AS row_count,
       count(DISTINCT daily_count) AS distinct_counts, min(daily_count)::BIGINT AS min_count,
       max(daily_count)::BIGINT AS max_count, sum(daily_count)::BIGINT AS summed_count,
       summed_count - max_count AS excess
FROM cases_deaths WHERE indicator IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
GROUP BY country, source, indicator, date HAVING count(*) > 1
