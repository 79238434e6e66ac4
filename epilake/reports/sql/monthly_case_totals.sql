-- Monthly totals for each country, each continent and the world.
SELECT level, year_month, if(level = 'world', NULL, continent) AS continent,
       if(level = 'country', country, NULL) AS country,
       coalesce(sum(daily_count) FILTER (indicator = 'confirmed cases'), 0)::BIGINT AS confirmed_cases,
       coalesce(sum(daily_count) FILTER (indicator = 'deaths'), 0)::BIGINT AS deaths
FROM cases_deaths LEFT JOIN (SELECT DISTINCT date, year_month FROM dim_date) USING (date),
     (VALUES ('country'), ('continent'), ('world')) AS levels(level)
WHERE indicator IN ('confirmed cases', 'deaths') AND length(country_code) > 0 GROUP BY 1, 2, 3, 4
