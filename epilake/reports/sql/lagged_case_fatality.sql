-- Each country's monthly deaths against the cases of two weeks earlier.
SELECT country, date_trunc('month', date + if(indicator = 'deaths', 0, 14))::DATE AS month_start,
       (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths,
       (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS earlier_cases,
       if(earlier_cases > 0, 100 * deaths::DOUBLE / earlier_cases, NULL) AS fatality_percent
FROM cases_deaths
WHERE indicator IN ('confirmed cases', 'deaths')
  AND country IS NOT NULL AND date IS NOT NULL AND daily_count IS NOT NULL
GROUP BY 1, 2
