-- Places and years whose six age shares don't add up to about 100.
WITH cells AS (
    SELECT replace(string_split(packed_key, ',')[1], 'PC_', '') AS age_group,
           string_split(packed_key, ',')[2] AS place_code, name[2:]::INTEGER AS year,
           trim(regexp_replace(cell, '[a-z]', '', 'g'), ' ') AS number
    FROM (UNPIVOT population_by_age ON COLUMNS('^y20') INTO NAME name VALUE cell)
),
shares AS (
    SELECT *, try_cast(try_cast(number AS DECIMAL(30, 2)) AS DECIMAL(4, 2)) AS share
    FROM cells
    WHERE regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND place_code <> ''
      AND age_group IN ('Y0_14', 'Y15_24', 'Y25_49', 'Y50_64', 'Y65_79', 'Y80_MAX')
)
SELECT place_code, year, count(*) AS share_count, sum(share)::DECIMAL(18, 2) AS total
FROM shares WHERE share IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT age_group) = 6 AND total NOT BETWEEN 99 AND 101
