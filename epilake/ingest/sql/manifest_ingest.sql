-- What becomes of each manifest entry.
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
)
SELECT relative_url, file_name, status, if(status = 'landed', line_count, NULL) AS line_count,
       if(status = 'landed', byte_count, NULL) AS byte_count
FROM entries
