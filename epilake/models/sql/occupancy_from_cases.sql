-- Each country's least-squares line of occupancy on recent cases.
WITH counts AS (
    SELECT country, date, sum(daily_count)::DOUBLE AS cases
    FROM cases_deaths WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL GROUP BY ALL
),
beds AS (
    SELECT country, date, sum(value) AS occupancy
    FROM hospital_admissions WHERE indicator = 'Daily hospital occupancy' AND isfinite(value) GROUP BY ALL
),
examples AS (
    SELECT country, beds.date < DATE '2021-01-04' AS trains, occupancy, sum(cases) AS x
    FROM beds JOIN counts USING (country) WHERE beds.date - counts.date BETWEEN 1 AND 14
    GROUP BY country, beds.date, occupancy HAVING count(*) = 14
),
fits AS (
    SELECT country, regr_intercept(occupancy, x) AS intercept, regr_slope(occupancy, x) AS slope
    FROM examples WHERE trains GROUP BY country HAVING count(*) >= 14 AND count(DISTINCT x) > 1
)
SELECT country, count(*) FILTER (trains) AS train_days, count(*) FILTER (NOT trains) AS test_days, intercept, slope,
       avg(abs(occupancy - (intercept + slope * x))) FILTER (NOT trains) AS test_error
FROM examples JOIN fits USING (country) GROUP BY country, intercept, slope
