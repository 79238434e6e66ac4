-- Sources whose last report lies two weeks or more before their country's last.
SELECT table_name, country, source, count(*) AS row_count, max(date) AS last_date,
       (max(max(date)) OVER (PARTITION BY table_name, country) - max(date))::INTEGER AS silent_days
FROM (
    SELECT 'cases_deaths' AS table_name, country, source, date FROM cases_deaths
    UNION ALL
    SELECT 'hospital_admissions', country, source, date FROM hospital_admissions
)
WHERE country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
GROUP BY table_name, country, source
QUALIFY silent_days >= 14
