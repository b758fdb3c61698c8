SELECT 'date_key' AS column_name, f.date_key AS orphan_key, count(*) AS row_count FROM loan_facts f WHERE f.date_key IS NULL OR f.date_key NOT IN (SELECT date_key FROM dim_date) GROUP BY f.date_key
UNION ALL
SELECT 'grade_key' AS column_name, f.grade_key AS orphan_key, count(*) AS row_count FROM loan_facts f WHERE f.grade_key IS NULL OR f.grade_key NOT IN (SELECT grade_key FROM dim_grade) GROUP BY f.grade_key
UNION ALL
SELECT 'purpose_key' AS column_name, f.purpose_key AS orphan_key, count(*) AS row_count FROM loan_facts f WHERE f.purpose_key IS NULL OR f.purpose_key NOT IN (SELECT purpose_key FROM dim_purpose) GROUP BY f.purpose_key
UNION ALL
SELECT 'ownership_key' AS column_name, f.ownership_key AS orphan_key, count(*) AS row_count FROM loan_facts f WHERE f.ownership_key IS NULL OR f.ownership_key NOT IN (SELECT ownership_key FROM dim_ownership) GROUP BY f.ownership_key
UNION ALL
SELECT 'status_key' AS column_name, f.status_key AS orphan_key, count(*) AS row_count FROM loan_facts f WHERE f.status_key IS NULL OR f.status_key NOT IN (SELECT status_key FROM dim_status) GROUP BY f.status_key
