-- The occupancy reports of code DK on 2020-09-30 beside their sums.
WITH codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
)
SELECT country, source, indicator, value,
       sum(value) FILTER (indicator = 'Daily hospital occupancy') OVER same_source AS daily_hospital_occupancy,
       sum(value) FILTER (indicator = 'Daily ICU occupancy') OVER same_source AS daily_icu_occupancy
FROM hospital_admissions JOIN codes USING (country)
WHERE country_code_2_digit = 'DK' AND date = DATE '2020-09-30'
  AND indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
WINDOW same_source AS (PARTITION BY country, source)
