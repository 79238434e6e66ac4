-- The narrowest type of each column of each published file.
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
    SELECT relative_url, unnest(string_split(header, ',')) AS column_name,
           generate_subscripts(string_split(header, ','), 1) AS position
    FROM headers
),
evidence AS (
    SELECT relative_url, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
    FROM data_lines WHERE well_quoted AND len(cells) = len(string_split(header, ','))
)
SELECT relative_url, position::INT AS position, column_name,
       CASE count(cell) WHEN 0 THEN 'string'
            WHEN count(try_cast(regexp_extract(cell, '^-?[0-9]+$') AS INT)) THEN 'int'
            WHEN count(try_cast(regexp_extract(cell, '^-?[0-9]+$') AS BIGINT)) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count(if(cell >= '0001', try_cast(regexp_extract(cell, '^[0-9]{4}(-[0-9]{2}){2}$') AS DATE), NULL))
                THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_count
FROM named LEFT JOIN evidence USING (relative_url, position) GROUP BY relative_url, position, column_name
