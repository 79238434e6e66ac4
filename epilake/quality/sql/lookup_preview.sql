-- The first five rows of the country lookup.
SELECT row_number() OVER (
           ORDER BY country NULLS FIRST, country_code_2_digit NULLS FIRST, country_code_3_digit NULLS FIRST,
                    continent NULLS FIRST, population NULLS FIRST
       )::INT AS position, *
FROM country_lookup QUALIFY position <= 5
