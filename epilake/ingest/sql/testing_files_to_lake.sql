-- The testing table of the files of either layout that the manifest lands.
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
named AS (
    SELECT map(string_split(header, ','), list_resize(cells, len(string_split(header, ',')))) AS cell
    FROM data_lines
    WHERE starts_with(relative_url, 'testing/') AND line <> '' AND well_quoted AND NOT repeats_header
      AND regexp_full_match(header, 'country,country_code,year_week,(level,region,region_name,)?'
          || 'new_cases,tests_done,population,testing_rate,positivity_rate,testing_data_source')
      AND relative_url IN (SELECT relative_url FROM entries WHERE status = 'landed')
),
reports AS (
    SELECT cell['country'] AS country, cell['year_week'] AS year_week, cell['level'] AS level,
           cell['region'] AS region, cell['region_name'] AS region_name,
           try_cast(regexp_extract(cell['new_cases'], '^-?[0-9]+$') AS BIGINT) AS new_cases,
           try_cast(regexp_extract(cell['tests_done'], '^-?[0-9]+$') AS BIGINT) AS tests_done,
           try_cast(regexp_extract(cell['population'], '^-?[0-9]+$') AS BIGINT) AS population,
           try_cast(regexp_extract(cell['testing_rate'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS testing_rate,
           try_cast(regexp_extract(cell['positivity_rate'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS positivity_rate,
           cell['testing_data_source'] AS testing_data_source
    FROM named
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
SELECT reports.*, country_code_2_digit, country_code_3_digit, reported_week_start_date, reported_week_end_date
FROM reports LEFT JOIN countries USING (country)
LEFT JOIN weeks ON year = try_cast(regexp_extract(year_week, '^([0-9]{4})-W[0-9]{1,2}$', 1) AS INTEGER)
               AND week_of_year = try_cast(year_week[7:] AS INTEGER)
