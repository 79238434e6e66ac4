-- Published files that no entry of the manifest lands.
WITH files AS (
    SELECT relative_url, count(*) AS line_count FROM file_lines GROUP BY relative_url
),
usable AS (
    SELECT relative_url, count(*) OVER (PARTITION BY file_name) AS claims
    FROM (SELECT DISTINCT * FROM file_manifest) JOIN files USING (relative_url)
    WHERE regexp_full_match(file_name, '[A-Za-z0-9][A-Za-z0-9._-]*')
)
SELECT relative_url,
       CASE WHEN relative_url IN (SELECT relative_url FROM usable) THEN 'conflict'
            WHEN relative_url IN (SELECT relative_url FROM file_manifest) THEN 'invalid'
            ELSE 'unlisted' END AS reason,
       line_count
FROM files WHERE relative_url NOT IN (SELECT relative_url FROM usable WHERE claims = 1)
