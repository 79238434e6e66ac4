-- Rows and control totals of each stage of the cases and deaths job.
WITH wide AS (
    SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM cases_deaths WHERE continent = 'Europe' AND length(country_code) > 0 GROUP BY ALL
),
reports AS (
    SELECT continent, country_code, if(indicator = 'confirmed cases', daily_count, NULL) AS confirmed_cases,
           if(indicator = 'deaths', daily_count, NULL) AS deaths
    FROM cases_deaths
),
held AS (
    SELECT 'all' AS kind, confirmed_cases, deaths FROM reports
    UNION ALL
    SELECT 'european', confirmed_cases, deaths FROM reports WHERE continent = 'Europe' AND length(country_code) > 0
    UNION ALL
    SELECT 'wide', confirmed_cases, deaths FROM wide
)
SELECT stage, count(kind) AS row_count,
       coalesce(sum(confirmed_cases), 0)::BIGINT AS confirmed_cases, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM (VALUES ('read', 'all'), ('filtered', 'european'), ('pivoted', 'wide'), ('joined', 'wide'), ('written', 'wide'))
    AS stages(stage, holds)
LEFT JOIN held ON kind = holds
GROUP BY stage
