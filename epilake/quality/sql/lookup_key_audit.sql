-- Missing, repeated and conflicting keys of the country lookup.
WITH keyed AS (
    SELECT unnest(['country', 'country_code_2_digit', 'country_code_3_digit']) AS key_column,
           unnest([country, country_code_2_digit, country_code_3_digit]) AS key_value, entry AS whole_row
    FROM country_lookup AS entry
)
SELECT key_column, key_value,
       CASE WHEN coalesce(key_value, '') = '' THEN 'missing'
            WHEN count(DISTINCT whole_row) = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed GROUP BY key_column, key_value HAVING coalesce(key_value, '') = '' OR count(*) > 1
