-- Each cleaned 2019 percentage with its rows and spellings.
SELECT CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(try_cast(number AS DECIMAL(30, 2)) AS DECIMAL(4, 2)) END AS percentage_2019,
       count(*) AS row_count, count(DISTINCT y2019) AS spellings
FROM (SELECT y2019, trim(regexp_replace(y2019, '[a-z]', '', 'g'), ' ') AS number FROM population_by_age)
GROUP BY ALL
