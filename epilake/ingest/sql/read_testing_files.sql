-- Typed rows of the published testing files of both layouts.
WITH headers AS (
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
    SELECT *, map(string_split(header, ','), list_resize(cells, len(string_split(header, ',')))) AS cell
    FROM data_lines
    WHERE starts_with(relative_url, 'testing/') AND line <> '' AND well_quoted AND NOT repeats_header
      AND regexp_full_match(header, 'country,country_code,year_week,(level,region,region_name,)?'
          || 'new_cases,tests_done,population,testing_rate,positivity_rate,testing_data_source')
)
SELECT relative_url, line_no, cell['country'] AS country, cell['country_code'] AS country_code,
       cell['year_week'] AS year_week, cell['level'] AS level, cell['region'] AS region,
       cell['region_name'] AS region_name,
       try_cast(regexp_extract(cell['new_cases'], '^-?[0-9]+$') AS BIGINT) AS new_cases,
       try_cast(regexp_extract(cell['tests_done'], '^-?[0-9]+$') AS BIGINT) AS tests_done,
       try_cast(regexp_extract(cell['population'], '^-?[0-9]+$') AS BIGINT) AS population,
       try_cast(regexp_extract(cell['testing_rate'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS testing_rate,
       try_cast(regexp_extract(cell['positivity_rate'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS positivity_rate,
       cell['testing_data_source'] AS testing_data_source
FROM named
