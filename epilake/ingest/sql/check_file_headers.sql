-- Each published file's closest layout and how its header differs from it.
WITH files AS (
    SELECT relative_url, count(*) - 1 AS data_lines,
           string_split(lower(regexp_replace(arg_min(line, line_no), '^\x{FEFF}', '')), ',') AS found
    FROM file_lines GROUP BY relative_url
),
layouts AS (
    SELECT 'cases_deaths' AS layout, list(column_name) AS declared FROM (DESCRIBE cases_deaths)
    UNION ALL
    SELECT 'hospital_admissions' AS layout, list(column_name) AS declared FROM (DESCRIBE hospital_admissions)
    UNION ALL
    SELECT 'testing' AS layout, list(column_name) AS declared FROM (DESCRIBE testing)
    UNION ALL
    SELECT 'testing_regional' AS layout, list(column_name) AS declared FROM (DESCRIBE testing_regional)
    UNION ALL
    SELECT 'country_response' AS layout, list(column_name) AS declared FROM (DESCRIBE country_response)
)
SELECT relative_url, layout,
       CASE WHEN layout IS NULL THEN 'unknown' WHEN found = declared THEN 'ok'
            WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'changed' END AS status,
       len(found)::INT AS column_count,
       len([name FOR name IN declared IF name NOT IN found])::INT AS missing_count,
       if(layout IS NULL, NULL, list_unique([name FOR name IN found IF name NOT IN declared]))::INT AS extra_count,
       data_lines
FROM files LEFT JOIN layouts ON list_has_any(found, declared)
QUALIFY row_number() OVER (
    PARTITION BY relative_url ORDER BY len(list_intersect(found, declared)) DESC, len(declared), layout
) = 1
