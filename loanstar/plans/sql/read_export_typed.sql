SELECT loan_id, batch_id, line_no, exported_at, CASE WHEN trim(issue_d) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(issue_d) END AS issue_d, CASE WHEN trim(term) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(term) END AS term, CASE WHEN trim(grade) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(grade) END AS grade, CASE WHEN trim(sub_grade) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(sub_grade) END AS sub_grade, CASE WHEN trim(purpose) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(purpose) END AS purpose, CASE WHEN trim(home_ownership) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(home_ownership) END AS home_ownership, CASE WHEN trim(loan_status) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(loan_status) END AS loan_status, CASE WHEN trim(emp_title) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(emp_title) END AS emp_title, CASE WHEN trim(emp_length) IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim(emp_length) END AS emp_length, loan_amnt, int_rate, installment, annual_inc, dti, revol_util, delinq_2yrs, total_acc, out_prncp, total_pymnt, total_rec_prncp, total_rec_int, recoveries, collection_recovery_fee, CASE WHEN trim("desc") IN ('n/a', 'NA', 'N/A', 'null', 'NULL', '') THEN NULL ELSE trim("desc") END AS "desc"
FROM loan_export
