-- Country names that the lookup lacks, with the name probably meant.
WITH used AS (
    SELECT 'cases_deaths' AS table_name, country, count(*) AS row_count FROM cases_deaths GROUP BY country
    UNION ALL
    SELECT 'hospital_admissions' AS table_name, country, count(*) AS row_count FROM hospital_admissions GROUP BY country
    UNION ALL
    SELECT 'testing' AS table_name, country, count(*) AS row_count FROM testing GROUP BY country
    UNION ALL
    SELECT 'testing_regional' AS table_name, country, count(*) AS row_count FROM testing_regional GROUP BY country
    UNION ALL
    SELECT 'country_response' AS table_name, country, count(*) AS row_count FROM country_response GROUP BY country
)
SELECT *, (SELECT min(known.country) FROM country_lookup AS known
           WHERE translate(trim(known.country, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               = translate(trim(used.country, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          ) AS suggested_country
FROM used ANTI JOIN country_lookup USING (country)
