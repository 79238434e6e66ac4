-- The wide European table of the cases files that the manifest lands.
WITH files AS (
    SELECT relative_url, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS byte_count
    FROM file_lines GROUP BY relative_url
),
listed AS (
    SELECT *, coalesce(relative_url IS NOT NULL
                       AND regexp_full_match(file_name, '[A-Za-z0-9][A-Za-z0-9._-]*'), false) AS is_valid
    FROM (SELECT DISTINCT relative_url, file_name FROM file_manifest) LEFT JOIN files USING (relative_url)
),
entries AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
                   WHEN line_count IS NULL THEN 'missing'
                   WHEN count(line_count) OVER (PARTITION BY file_name) > 1 THEN 'conflict'
                   ELSE 'landed' END AS status
    FROM listed
),
headers AS (
    SELECT relative_url, min(line_no) AS header_no, regexp_replace(arg_min(line, line_no), '^\x{FEFF}', '') AS header
    FROM file_lines GROUP BY relative_url
),
data_lines AS (
    SELECT relative_url, line_no, line, lower(header) AS header,
           lower(regexp_replace(line, '^\x{FEFF}', '')) = lower(header) AS repeats_header,
           regexp_full_match(line || ',', '(?s)(("([^"\\]|\\.)*"|[^",]*),)*') AS well_quoted,
           [nullif(if(field LIKE '"%', regexp_replace(field[2:-2], '(?s)\\(.)', '\1', 'g'), field), '')
            FOR field IN regexp_extract_all(line || ',', '(?s)("([^"\\]|\\.)*"|[^",]*),', 1)] AS cells
    FROM file_lines JOIN headers USING (relative_url) WHERE line_no > header_no
),
reports AS (
    SELECT relative_url, line_no, cells[1] AS country, cells[2] AS country_code, cells[3] AS continent,
           try_cast(regexp_extract(cells[4], '^-?[0-9]+$') AS BIGINT) AS population, cells[5] AS indicator,
           try_cast(regexp_extract(cells[6], '^-?[0-9]+$') AS BIGINT) AS daily_count,
           if(cells[7] >= '0001', try_cast(regexp_extract(cells[7], '^[0-9]{4}(-[0-9]{2}){2}$') AS DATE), NULL) AS date,
           try_cast(regexp_extract(cells[8], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS rate_14_day, cells[9] AS source
    FROM data_lines
    WHERE starts_with(relative_url, 'cases_deaths/') AND line <> '' AND well_quoted AND NOT repeats_header
      AND header = 'country,country_code,continent,population,indicator,daily_count,date,rate_14_day,source'
      AND relative_url IN (SELECT relative_url FROM entries WHERE status = 'landed')
),
wide AS (
    SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
           (sum(daily_count) FILTER (indicator = 'confirmed cases'))::BIGINT AS confirmed_cases,
           (sum(daily_count) FILTER (indicator = 'deaths'))::BIGINT AS deaths
    FROM reports WHERE continent = 'Europe' AND length(country_code) > 0 GROUP BY ALL
),
codes AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit FROM country_lookup GROUP BY country
)
SELECT country, country_code_2_digit, country_code_3_digit, population, source, reported_date, confirmed_cases, deaths
FROM wide LEFT JOIN codes USING (country)
