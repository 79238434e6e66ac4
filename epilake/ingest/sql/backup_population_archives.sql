-- The dated name, size and digest of each upload's backup.
SELECT archive_id, (uploaded_at + INTERVAL 330 MINUTE)::DATE AS backup_date,
       'population_by_age.tsv.gz_' || strftime(backup_date, '%Y-%m-%d') AS backup_name,
       octet_length(content) AS byte_count, sha256(content) AS sha256
FROM population_archives WHERE content IS NOT NULL
