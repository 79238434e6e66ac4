-- All year columns of the population file as a long table.
WITH cells AS (
    SELECT packed_key, unnest(range(2008, 2020)) AS year,
           unnest([y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019]) AS cell
    FROM population_by_age
)
SELECT replace(string_split(packed_key, ',')[1], 'PC_', '') AS age_group,
       string_split(packed_key, ',')[2] AS place_code, year::INT AS year,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(try_cast(number AS DECIMAL(30, 2)) AS DECIMAL(4, 2)) END AS percentage,
       nullif(array_to_string(regexp_extract_all(cell, '[a-z]'), ''), '') AS flags
FROM (SELECT *, trim(regexp_replace(cell, '[a-z]', '', 'g'), ' ') AS number FROM cells)
