-- The hospital reports as a reader of their CSV extract gets them.
SELECT nullif(country, '') AS country, nullif(indicator, '') AS indicator, date AS reported_date,
       nullif(year_week, '') AS reported_year_week, value, nullif(source, '') AS source, nullif(url, '') AS url
FROM hospital_admissions
