-- The daily hospital occupancy table.
WITH daily AS (
    SELECT country, date AS reported_date, source,
           sum(value) FILTER (indicator = 'Daily ICU occupancy') AS daily_icu_occupancy,
           sum(value) FILTER (indicator = 'Daily hospital occupancy') AS daily_hospital_occupancy
    FROM hospital_admissions WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') GROUP BY ALL
),
countries AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit,
           max(country_code_3_digit) AS country_code_3_digit, max(population) AS population
    FROM country_lookup WHERE country IS NOT NULL GROUP BY country
)
SELECT country, country_code_2_digit, country_code_3_digit, population, reported_date, source,
       daily_icu_occupancy, daily_hospital_occupancy
FROM daily LEFT JOIN countries USING (country)
