-- Cases before and after each start of a measure.
WITH days AS (
    SELECT country, source, date, sum(daily_count)::BIGINT AS day_count
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT DISTINCT country, response_measure, date_start FROM country_response
    WHERE country IS NOT NULL AND response_measure IS NOT NULL AND date_start IS NOT NULL
),
compared AS (
    SELECT country, date_start, source, sum(day_count) FILTER (date < date_start) AS earlier,
           sum(day_count) FILTER (date > date_start) AS later
    FROM (SELECT DISTINCT country, date_start FROM starts) JOIN days USING (country)
    WHERE date - date_start BETWEEN -14 AND -1 OR date - date_start BETWEEN 14 AND 27
    GROUP BY ALL HAVING count(*) = 28
)
SELECT country, response_measure, date_start, count(source) AS source_count, sum(earlier)::BIGINT AS cases_before,
       sum(later)::BIGINT AS cases_after, count(*) FILTER (later < earlier) AS falling_sources,
       if(cases_before > 0, cases_after / cases_before, NULL) AS ratio
FROM starts LEFT JOIN compared USING (country, date_start) GROUP BY country, response_measure, date_start
