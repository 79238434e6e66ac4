-- Typed rows of the published hospital files.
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
)
SELECT relative_url, line_no, cells[1] AS country, cells[2] AS indicator,
       if(cells[3] >= '0001', try_cast(regexp_extract(cells[3], '^[0-9]{4}(-[0-9]{2}){2}$') AS DATE), NULL) AS date,
       cells[4] AS year_week, try_cast(regexp_extract(cells[5], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS value,
       cells[6] AS source, cells[7] AS url
FROM data_lines
WHERE starts_with(relative_url, 'hospital_admissions/') AND line <> '' AND well_quoted AND NOT repeats_header
  AND header = 'country,indicator,date,year_week,value,source,url'
