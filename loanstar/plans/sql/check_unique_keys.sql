SELECT 'loan_facts' AS table_name, 'loan_id' AS column_name, CAST(loan_id AS VARCHAR) AS key_value, count(*) AS row_count FROM loan_facts WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_grade' AS table_name, 'grade_key' AS column_name, CAST(grade_key AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_grade WHERE grade_key IS NOT NULL GROUP BY grade_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_purpose' AS table_name, 'purpose_key' AS column_name, CAST(purpose_key AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_purpose WHERE purpose_key IS NOT NULL GROUP BY purpose_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_ownership' AS table_name, 'ownership_key' AS column_name, CAST(ownership_key AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_ownership WHERE ownership_key IS NOT NULL GROUP BY ownership_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_status' AS table_name, 'status_key' AS column_name, CAST(status_key AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_status WHERE status_key IS NOT NULL GROUP BY status_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_grade' AS table_name, 'sub_grade' AS column_name, CAST(sub_grade AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_grade WHERE sub_grade IS NOT NULL GROUP BY sub_grade HAVING count(*) > 1
UNION ALL
SELECT 'dim_purpose' AS table_name, 'purpose' AS column_name, CAST(purpose AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_purpose WHERE purpose IS NOT NULL GROUP BY purpose HAVING count(*) > 1
UNION ALL
SELECT 'dim_ownership' AS table_name, 'home_ownership' AS column_name, CAST(home_ownership AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_ownership WHERE home_ownership IS NOT NULL GROUP BY home_ownership HAVING count(*) > 1
UNION ALL
SELECT 'dim_status' AS table_name, 'loan_status' AS column_name, CAST(loan_status AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_status WHERE loan_status IS NOT NULL GROUP BY loan_status HAVING count(*) > 1
