SELECT 'loan_amnt' AS column_name, 'decimal(10,2)' AS target_type, count(*) FILTER (WHERE abs(loan_amnt) >= 100000000) AS misfits FROM loan_export
UNION ALL
SELECT 'installment' AS column_name, 'decimal(10,2)' AS target_type, count(*) FILTER (WHERE abs(installment) >= 100000000) AS misfits FROM loan_export
UNION ALL
SELECT 'int_rate' AS column_name, 'decimal(5,2)' AS target_type, count(*) FILTER (WHERE abs(int_rate) >= 1000) AS misfits FROM loan_export
UNION ALL
SELECT 'annual_inc' AS column_name, 'decimal(12,2)' AS target_type, count(*) FILTER (WHERE abs(annual_inc) >= 10000000000) AS misfits FROM loan_export
UNION ALL
SELECT 'dti' AS column_name, 'decimal(6,2)' AS target_type, count(*) FILTER (WHERE abs(dti) >= 10000) AS misfits FROM loan_export
UNION ALL
SELECT 'revol_util' AS column_name, 'decimal(6,2)' AS target_type, count(*) FILTER (WHERE abs(revol_util) >= 10000) AS misfits FROM loan_export
UNION ALL
SELECT 'out_prncp' AS column_name, 'decimal(12,2)' AS target_type, count(*) FILTER (WHERE abs(out_prncp) >= 10000000000) AS misfits FROM loan_export
UNION ALL
SELECT 'total_pymnt' AS column_name, 'decimal(12,2)' AS target_type, count(*) FILTER (WHERE abs(total_pymnt) >= 10000000000) AS misfits FROM loan_export
UNION ALL
SELECT 'total_rec_prncp' AS column_name, 'decimal(12,2)' AS target_type, count(*) FILTER (WHERE abs(total_rec_prncp) >= 10000000000) AS misfits FROM loan_export
UNION ALL
SELECT 'total_rec_int' AS column_name, 'decimal(12,2)' AS target_type, count(*) FILTER (WHERE abs(total_rec_int) >= 10000000000) AS misfits FROM loan_export
UNION ALL
SELECT 'recoveries' AS column_name, 'decimal(12,2)' AS target_type, count(*) FILTER (WHERE abs(recoveries) >= 10000000000) AS misfits FROM loan_export
UNION ALL
SELECT 'collection_recovery_fee' AS column_name, 'decimal(10,2)' AS target_type, count(*) FILTER (WHERE abs(collection_recovery_fee) >= 100000000) AS misfits FROM loan_export
UNION ALL
SELECT 'delinq_2yrs' AS column_name, '-128 to 127' AS target_type, count(*) FILTER (WHERE delinq_2yrs < -128 OR delinq_2yrs > 127) AS misfits FROM loan_export
UNION ALL
SELECT 'total_acc' AS column_name, '-32768 to 32767' AS target_type, count(*) FILTER (WHERE total_acc < -32768 OR total_acc > 32767) AS misfits FROM loan_export
UNION ALL
SELECT 'grade' AS column_name, '1' AS target_type, count(*) FILTER (WHERE length(trim(grade)) > 1) AS misfits FROM loan_export
UNION ALL
SELECT 'sub_grade' AS column_name, '2' AS target_type, count(*) FILTER (WHERE length(trim(sub_grade)) > 2) AS misfits FROM loan_export
UNION ALL
SELECT 'purpose' AS column_name, '50' AS target_type, count(*) FILTER (WHERE length(trim(purpose)) > 50) AS misfits FROM loan_export
UNION ALL
SELECT 'home_ownership' AS column_name, '20' AS target_type, count(*) FILTER (WHERE length(trim(home_ownership)) > 20) AS misfits FROM loan_export
UNION ALL
SELECT 'loan_status' AS column_name, '30' AS target_type, count(*) FILTER (WHERE length(trim(loan_status)) > 30) AS misfits FROM loan_export
UNION ALL
SELECT 'emp_length' AS column_name, '10' AS target_type, count(*) FILTER (WHERE length(trim(emp_length)) > 10) AS misfits FROM loan_export
UNION ALL
SELECT 'term' AS column_name, '12' AS target_type, count(*) FILTER (WHERE length(trim(term)) > 12) AS misfits FROM loan_export
