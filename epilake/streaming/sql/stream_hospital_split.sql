-- The rows of the daily and the weekly table once all reports are in.
WITH countries AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit,
           max(country_code_3_digit) AS country_code_3_digit, max(population) AS population
    FROM country_lookup WHERE country IS NOT NULL GROUP BY country
)
SELECT if(indicator LIKE 'Daily%', 'daily', 'weekly') AS target, country, country_code_2_digit, country_code_3_digit,
       population, indicator, if(target = 'daily', date, NULL) AS reported_date,
       if(target = 'weekly', year_week, NULL) AS reported_year_week, value, source
FROM hospital_admissions LEFT JOIN countries USING (country)
WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
   OR indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
