SELECT 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'grade_key' AS column_name, count(*) FILTER (WHERE grade_key IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'purpose_key' AS column_name, count(*) FILTER (WHERE purpose_key IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'ownership_key' AS column_name, count(*) FILTER (WHERE ownership_key IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'status_key' AS column_name, count(*) FILTER (WHERE status_key IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'term_months' AS column_name, count(*) FILTER (WHERE term_months IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'term_label' AS column_name, count(*) FILTER (WHERE term_label IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'loan_amnt' AS column_name, count(*) FILTER (WHERE loan_amnt IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'int_rate' AS column_name, count(*) FILTER (WHERE int_rate IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'installment' AS column_name, count(*) FILTER (WHERE installment IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'annual_inc' AS column_name, count(*) FILTER (WHERE annual_inc IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'annual_inc_capped' AS column_name, count(*) FILTER (WHERE annual_inc_capped IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'annual_inc_flagged' AS column_name, count(*) FILTER (WHERE annual_inc_flagged IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'dti' AS column_name, count(*) FILTER (WHERE dti IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'dti_band' AS column_name, count(*) FILTER (WHERE dti_band IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'out_prncp' AS column_name, count(*) FILTER (WHERE out_prncp IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'total_pymnt' AS column_name, count(*) FILTER (WHERE total_pymnt IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'total_rec_prncp' AS column_name, count(*) FILTER (WHERE total_rec_prncp IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'total_rec_int' AS column_name, count(*) FILTER (WHERE total_rec_int IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'recoveries' AS column_name, count(*) FILTER (WHERE recoveries IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'collection_recovery_fee' AS column_name, count(*) FILTER (WHERE collection_recovery_fee IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'delinq_2yrs' AS column_name, count(*) FILTER (WHERE delinq_2yrs IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'total_acc' AS column_name, count(*) FILTER (WHERE total_acc IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'loan_to_income_pct' AS column_name, count(*) FILTER (WHERE loan_to_income_pct IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'repayment_progress_pct' AS column_name, count(*) FILTER (WHERE repayment_progress_pct IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'income_band' AS column_name, count(*) FILTER (WHERE income_band IS NULL) AS null_count FROM loan_facts
UNION ALL
SELECT 'loan_size_band' AS column_name, count(*) FILTER (WHERE loan_size_band IS NULL) AS null_count FROM loan_facts
