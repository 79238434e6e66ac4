-- Days of a European source that take several rows of the wide table.
SELECT country, source, date AS reported_date, count(*) AS row_count,
       count(DISTINCT country_code) > 1 AS codes_differ,
       min(population) AS least_population, max(population) AS greatest_population,
       bool_or(population IS NULL) AS lacks_population
FROM cases_deaths
WHERE continent = 'Europe' AND country_code <> '' AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (country_code, population)) > 1
