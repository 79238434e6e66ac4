-- The weekly hospital admissions table.
WITH weekly AS (
    SELECT country, year_week, source,
           sum(value) FILTER (indicator LIKE '%ICU%') AS weekly_new_icu_admissions_per_100k,
           sum(value) FILTER (indicator LIKE '%hospital%') AS weekly_new_hospital_admissions_per_100k
    FROM hospital_admissions
    WHERE indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
    GROUP BY ALL
),
countries AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit,
           max(country_code_3_digit) AS country_code_3_digit, max(population) AS population
    FROM country_lookup WHERE country IS NOT NULL GROUP BY country
),
weeks AS (
    SELECT label AS year_week, min(date) AS first_day, max(date) AS last_day
    FROM dim_date, unnest([printf('%04d-W%d', year, week_of_year),
                           printf('%04d-W%02d', year, week_of_year)]) AS t(label)
    GROUP BY label
)
SELECT country, country_code_2_digit, country_code_3_digit, population, year_week AS reported_year_week,
       first_day AS reported_week_start_date, last_day AS reported_week_end_date, source,
       weekly_new_icu_admissions_per_100k, weekly_new_hospital_admissions_per_100k
FROM weekly LEFT JOIN countries USING (country) LEFT JOIN weeks USING (year_week)
