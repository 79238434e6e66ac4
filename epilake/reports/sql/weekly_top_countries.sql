-- Each week's ten countries with the most cases per 100,000 people.
WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, country, sum(daily_count)::BIGINT AS cases
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND date IS NOT NULL AND daily_count IS NOT NULL
    GROUP BY ALL
),
people AS (
    SELECT country, max(population) AS population FROM country_lookup WHERE population > 0 GROUP BY country
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY cases_per_100k DESC, country)::INT AS position,
       country, cases, cases_per_100k
FROM (SELECT *, cases::DOUBLE * 100000 / population AS cases_per_100k FROM weeks JOIN people USING (country))
QUALIFY position <= 10
