-- Countries connected by chains of well-correlated weekly cases.
WITH RECURSIVE weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, country, sum(daily_count)::BIGINT AS cases
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND date IS NOT NULL AND daily_count IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT a.country AS one, b.country AS other
    FROM weeks AS a JOIN weeks AS b ON a.week_start = b.week_start AND a.country <> b.country
    GROUP BY ALL
    HAVING count(*) >= 12 AND min(a.cases) < max(a.cases) AND min(b.cases) < max(b.cases)
       AND corr(a.cases, b.cases) >= 0.95
),
reached AS (
    SELECT DISTINCT country, country AS member FROM weeks
    UNION
    SELECT country, other FROM reached JOIN links ON one = member
)
SELECT country, min(member) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = country) AS link_count
FROM reached GROUP BY country
