-- Summary statistics of each column of the European case reports.
WITH european AS (
    SELECT * FROM cases_deaths WHERE continent = 'Europe' AND length(country_code) > 0
)
SELECT 'country' AS column_name, count(country) AS filled_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
       min(country) AS min_value, max(country) AS max_value FROM european
UNION ALL
SELECT 'country_code_3_digit', count(country_code), NULL, NULL, min(country_code), max(country_code) FROM european
UNION ALL
SELECT 'population', count(population), avg(population), stddev_samp(population),
       min(population)::VARCHAR, max(population)::VARCHAR FROM european
UNION ALL
SELECT 'indicator', count(indicator), NULL, NULL, min(indicator), max(indicator) FROM european
UNION ALL
SELECT 'daily_count', count(daily_count), avg(daily_count), stddev_samp(daily_count),
       min(daily_count)::VARCHAR, max(daily_count)::VARCHAR FROM european
UNION ALL
SELECT 'reported_date', count(date), NULL, NULL, min(date)::VARCHAR, max(date)::VARCHAR FROM european
UNION ALL
SELECT 'source', count(source), NULL, NULL, min(source), max(source) FROM european
