-- Each country's 14-day totals and rates for every reported day.
WITH days AS (
    SELECT country, date,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM cases_deaths
    WHERE indicator IN ('confirmed cases', 'deaths')
      AND country IS NOT NULL AND date IS NOT NULL AND daily_count IS NOT NULL
    GROUP BY ALL
),
people AS (
    SELECT country, max(population) AS population FROM country_lookup WHERE population > 0 GROUP BY country
)
SELECT today.country, today.date AS reported_date, coalesce(sum(recent.confirmed_cases), 0)::BIGINT AS cases_14_day,
       coalesce(sum(recent.deaths), 0)::BIGINT AS deaths_14_day, count(*)::INT AS days_reported,
       cases_14_day::DOUBLE * 100000 / population AS case_rate,
       deaths_14_day::DOUBLE * 100000 / population AS death_rate
FROM days AS today
JOIN days AS recent ON recent.country = today.country AND recent.date BETWEEN today.date - 13 AND today.date
LEFT JOIN people ON people.country = today.country
GROUP BY today.country, today.date, population
