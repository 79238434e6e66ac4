-- Every faulty data line of the published files with its first fault.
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
faults AS (
    SELECT relative_url, line_no,
           bool_or(name IN ('population', 'daily_count', 'new_cases') AND NOT regexp_full_match(cell, '-?[0-9]{1,18}')
                   OR name = 'value' AND NOT regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]+)?')) AS bad_number,
           bool_or(name IN ('date', 'date_start', 'date_end')
                   AND if(cell >= '0001', try_cast(regexp_extract(cell, '^[0-9]{4}(-[0-9]{2}){2}$') AS DATE), NULL)
                       IS NULL
           ) AS bad_date
    FROM (
        SELECT relative_url, line_no, unnest(string_split(header, ',')) AS name, unnest(cells) AS cell FROM data_lines
    )
    WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT relative_url, line_no,
       CASE WHEN line = '' THEN 'empty' WHEN repeats_header THEN 'header' WHEN NOT well_quoted THEN 'quoting'
            WHEN len(cells) < len(string_split(header, ',')) THEN 'short'
            WHEN len(cells) > len(string_split(header, ',')) THEN 'long'
            WHEN bad_number THEN 'number' WHEN bad_date THEN 'date' END AS reason,
       line
FROM data_lines LEFT JOIN faults USING (relative_url, line_no) WHERE reason IS NOT NULL
