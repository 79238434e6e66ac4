-- The daily and the weekly table of the hospital files that the manifest lands.
WITH files AS (
    SELECT relative_url, count(*) AS line_count FROM file_lines GROUP BY relative_url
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
    SELECT cells[1] AS country, cells[2] AS indicator,
           if(cells[3] >= '0001', try_cast(regexp_extract(cells[3], '^[0-9]{4}(-[0-9]{2}){2}$') AS DATE), NULL) AS date,
           cells[4] AS year_week, try_cast(regexp_extract(cells[5], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS value,
           cells[6] AS source
    FROM data_lines
    WHERE starts_with(relative_url, 'hospital_admissions/') AND line <> '' AND well_quoted AND NOT repeats_header
      AND header = 'country,indicator,date,year_week,value,source,url'
      AND relative_url IN (SELECT relative_url FROM entries WHERE status = 'landed')
),
countries AS (
    SELECT country, max(country_code_2_digit) AS country_code_2_digit,
           max(country_code_3_digit) AS country_code_3_digit, max(population) AS population
    FROM country_lookup GROUP BY country
),
weeks AS (
    SELECT year, week_of_year, min(date) AS reported_week_start_date, max(date) AS reported_week_end_date
    FROM dim_date GROUP BY ALL
)
SELECT 'hospital_admissions_daily' AS table_name, country, country_code_2_digit, country_code_3_digit, population,
       date AS reported_date, source,
       sum(value) FILTER (indicator LIKE '%ICU%') AS daily_icu_occupancy,
       sum(value) FILTER (indicator LIKE '%hospital%') AS daily_hospital_occupancy
FROM reports LEFT JOIN countries USING (country)
WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
GROUP BY ALL
UNION ALL BY NAME
SELECT 'hospital_admissions_weekly' AS table_name, country, country_code_2_digit, country_code_3_digit, population,
       year_week AS reported_year_week, reported_week_start_date, reported_week_end_date, source,
       sum(value) FILTER (indicator LIKE '%ICU%') AS weekly_new_icu_admissions_per_100k,
       sum(value) FILTER (indicator LIKE '%hospital%') AS weekly_new_hospital_admissions_per_100k
FROM reports LEFT JOIN countries USING (country)
LEFT JOIN weeks ON year = try_cast(regexp_extract(year_week, '^([0-9]{4})-W[0-9]{1,2}$', 1) AS INTEGER)
               AND week_of_year = try_cast(year_week[7:] AS INTEGER)
WHERE indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
GROUP BY ALL
