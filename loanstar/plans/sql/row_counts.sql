SELECT 'loan_facts' AS table_name, count(*) AS row_count FROM loan_facts
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'dim_grade' AS table_name, count(*) AS row_count FROM dim_grade
UNION ALL
SELECT 'dim_purpose' AS table_name, count(*) AS row_count FROM dim_purpose
UNION ALL
SELECT 'dim_ownership' AS table_name, count(*) AS row_count FROM dim_ownership
UNION ALL
SELECT 'dim_status' AS table_name, count(*) AS row_count FROM dim_status
