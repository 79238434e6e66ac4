-- The correlation of each country's cases with its later occupancy.
WITH counts AS (
    SELECT country, date, sum(daily_count)::DOUBLE AS cases
    FROM cases_deaths WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL GROUP BY ALL
),
beds AS (
    SELECT country, date, sum(value) AS occupancy
    FROM hospital_admissions WHERE indicator = 'Daily hospital occupancy' AND isfinite(value) GROUP BY ALL
)
SELECT country, (beds.date - counts.date)::INT AS lag_days, count(*) AS pair_count,
       corr(cases, occupancy) AS correlation
FROM counts JOIN beds USING (country) WHERE beds.date - counts.date BETWEEN 0 AND 21
GROUP BY 1, 2 HAVING count(*) >= 28 AND count(DISTINCT cases) > 1 AND count(DISTINCT occupancy) > 1
