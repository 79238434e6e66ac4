-- The calendar, and the days it lacks of the weeks that reports fall into.
WITH labels AS (
    SELECT DISTINCT year_week[:4]::INTEGER AS year, year_week[7:]::INTEGER AS week
    FROM (
        SELECT year_week FROM hospital_admissions
        UNION SELECT year_week FROM testing
        UNION SELECT year_week FROM testing_regional
    )
    WHERE regexp_full_match(year_week, '[0-9]{4}-W[0-9]{1,2}')
),
reported AS (
    SELECT date FROM cases_deaths UNION SELECT date FROM hospital_admissions
),
days AS (
    SELECT (date - isodow(date)::INTEGER + weekday::INTEGER) AS d FROM reported, range(1, 8) AS t(weekday)
    WHERE date IS NOT NULL
    UNION
    SELECT make_date(year, 1, 1) + shift::INTEGER AS d FROM labels, range(-7, 373) AS t(shift)
    WHERE isoyear(d) = year AND weekofyear(d) = week
)
SELECT *, false AS is_added FROM dim_date
UNION ALL
SELECT year(d) * 10000 + month(d) * 100 + day(d), d, year(d)::INTEGER, month(d)::INTEGER, day(d)::INTEGER, dayname(d),
       dayofyear(d)::INTEGER, ((day(d) + 6) // 7)::INTEGER, weekofyear(d)::INTEGER, monthname(d),
       (year(d) * 100 + month(d))::INTEGER, (isoyear(d) * 100 + weekofyear(d))::INTEGER, true
FROM days
WHERE year(d) BETWEEN 1 AND 9999 AND d NOT IN (SELECT date FROM dim_date)
