-- Cases, deaths and occupancy per country and day.
WITH counts AS (
    SELECT country, date,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM cases_deaths WHERE indicator IN ('confirmed cases', 'deaths') GROUP BY ALL
),
beds AS (
    SELECT country, date, sum(value) FILTER (indicator = 'Daily hospital occupancy') AS hospital_occupancy,
           sum(value) FILTER (indicator = 'Daily ICU occupancy') AS icu_occupancy
    FROM hospital_admissions WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') GROUP BY ALL
),
people AS (
    SELECT country, max(population) AS population FROM country_lookup WHERE population > 0 GROUP BY country
)
SELECT country, date AS reported_date, population, confirmed_cases, deaths, hospital_occupancy, icu_occupancy,
       confirmed_cases::DOUBLE * 1000000 / population AS cases_per_million
FROM counts FULL JOIN beds USING (country, date) LEFT JOIN people USING (country)
WHERE country IS NOT NULL AND date IS NOT NULL
