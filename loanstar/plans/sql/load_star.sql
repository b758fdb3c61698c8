SELECT 'dim_date' AS table_name, count(*) AS rows_read, count(DISTINCT date_key) + max(CASE WHEN date_key IS NULL THEN 1 ELSE 0 END) AS rows_loaded, count(*) - count(DISTINCT date_key) - max(CASE WHEN date_key IS NULL THEN 1 ELSE 0 END) AS rows_skipped FROM dim_date
UNION ALL
SELECT 'dim_grade' AS table_name, count(*) AS rows_read, count(DISTINCT grade_key) + max(CASE WHEN grade_key IS NULL THEN 1 ELSE 0 END) AS rows_loaded, count(*) - count(DISTINCT grade_key) - max(CASE WHEN grade_key IS NULL THEN 1 ELSE 0 END) AS rows_skipped FROM dim_grade
UNION ALL
SELECT 'dim_purpose' AS table_name, count(*) AS rows_read, count(DISTINCT purpose_key) + max(CASE WHEN purpose_key IS NULL THEN 1 ELSE 0 END) AS rows_loaded, count(*) - count(DISTINCT purpose_key) - max(CASE WHEN purpose_key IS NULL THEN 1 ELSE 0 END) AS rows_skipped FROM dim_purpose
UNION ALL
SELECT 'dim_ownership' AS table_name, count(*) AS rows_read, count(DISTINCT ownership_key) + max(CASE WHEN ownership_key IS NULL THEN 1 ELSE 0 END) AS rows_loaded, count(*) - count(DISTINCT ownership_key) - max(CASE WHEN ownership_key IS NULL THEN 1 ELSE 0 END) AS rows_skipped FROM dim_ownership
UNION ALL
SELECT 'dim_status' AS table_name, count(*) AS rows_read, count(DISTINCT status_key) + max(CASE WHEN status_key IS NULL THEN 1 ELSE 0 END) AS rows_loaded, count(*) - count(DISTINCT status_key) - max(CASE WHEN status_key IS NULL THEN 1 ELSE 0 END) AS rows_skipped FROM dim_status
UNION ALL
SELECT 'loan_facts' AS table_name, count(*) AS rows_read, count(DISTINCT loan_id) + max(CASE WHEN loan_id IS NULL THEN 1 ELSE 0 END) AS rows_loaded, count(*) - count(DISTINCT loan_id) - max(CASE WHEN loan_id IS NULL THEN 1 ELSE 0 END) AS rows_skipped FROM loan_facts
