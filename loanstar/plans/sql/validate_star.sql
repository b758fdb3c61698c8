SELECT * FROM (
SELECT 'loan_facts' AS table_name, 'duplicate_key' AS check_name, 'loan_id' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM loan_facts WHERE loan_id IS NOT NULL GROUP BY loan_id)) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'duplicate_key' AS check_name, 'date_key' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key)) AS violations
UNION ALL
SELECT 'dim_grade' AS table_name, 'duplicate_key' AS check_name, 'grade_key' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_grade WHERE grade_key IS NOT NULL GROUP BY grade_key)) AS violations
UNION ALL
SELECT 'dim_purpose' AS table_name, 'duplicate_key' AS check_name, 'purpose_key' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_purpose WHERE purpose_key IS NOT NULL GROUP BY purpose_key)) AS violations
UNION ALL
SELECT 'dim_ownership' AS table_name, 'duplicate_key' AS check_name, 'ownership_key' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_ownership WHERE ownership_key IS NOT NULL GROUP BY ownership_key)) AS violations
UNION ALL
SELECT 'dim_status' AS table_name, 'duplicate_key' AS check_name, 'status_key' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_status WHERE status_key IS NOT NULL GROUP BY status_key)) AS violations
UNION ALL
SELECT 'dim_grade' AS table_name, 'duplicate_key' AS check_name, 'sub_grade' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_grade WHERE sub_grade IS NOT NULL GROUP BY sub_grade)) AS violations
UNION ALL
SELECT 'dim_purpose' AS table_name, 'duplicate_key' AS check_name, 'purpose' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_purpose WHERE purpose IS NOT NULL GROUP BY purpose)) AS violations
UNION ALL
SELECT 'dim_ownership' AS table_name, 'duplicate_key' AS check_name, 'home_ownership' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_ownership WHERE home_ownership IS NOT NULL GROUP BY home_ownership)) AS violations
UNION ALL
SELECT 'dim_status' AS table_name, 'duplicate_key' AS check_name, 'loan_status' AS column_name, (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_status WHERE loan_status IS NOT NULL GROUP BY loan_status)) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'loan_id' AS column_name, (SELECT count(*) FROM loan_facts WHERE loan_id IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'date_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE date_key IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'grade_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE grade_key IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'purpose_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE purpose_key IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'ownership_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE ownership_key IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'status_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE status_key IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'term_months' AS column_name, (SELECT count(*) FROM loan_facts WHERE term_months IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'term_label' AS column_name, (SELECT count(*) FROM loan_facts WHERE term_label IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'loan_amnt' AS column_name, (SELECT count(*) FROM loan_facts WHERE loan_amnt IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'int_rate' AS column_name, (SELECT count(*) FROM loan_facts WHERE int_rate IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'installment' AS column_name, (SELECT count(*) FROM loan_facts WHERE installment IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'annual_inc' AS column_name, (SELECT count(*) FROM loan_facts WHERE annual_inc IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'annual_inc_capped' AS column_name, (SELECT count(*) FROM loan_facts WHERE annual_inc_capped IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'annual_inc_flagged' AS column_name, (SELECT count(*) FROM loan_facts WHERE annual_inc_flagged IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'dti' AS column_name, (SELECT count(*) FROM loan_facts WHERE dti IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'dti_band' AS column_name, (SELECT count(*) FROM loan_facts WHERE dti_band IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'out_prncp' AS column_name, (SELECT count(*) FROM loan_facts WHERE out_prncp IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'total_pymnt' AS column_name, (SELECT count(*) FROM loan_facts WHERE total_pymnt IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'total_rec_prncp' AS column_name, (SELECT count(*) FROM loan_facts WHERE total_rec_prncp IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'total_rec_int' AS column_name, (SELECT count(*) FROM loan_facts WHERE total_rec_int IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'recoveries' AS column_name, (SELECT count(*) FROM loan_facts WHERE recoveries IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'collection_recovery_fee' AS column_name, (SELECT count(*) FROM loan_facts WHERE collection_recovery_fee IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'delinq_2yrs' AS column_name, (SELECT count(*) FROM loan_facts WHERE delinq_2yrs IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'total_acc' AS column_name, (SELECT count(*) FROM loan_facts WHERE total_acc IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'loan_to_income_pct' AS column_name, (SELECT count(*) FROM loan_facts WHERE loan_to_income_pct IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'repayment_progress_pct' AS column_name, (SELECT count(*) FROM loan_facts WHERE repayment_progress_pct IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'income_band' AS column_name, (SELECT count(*) FROM loan_facts WHERE income_band IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'not_null' AS check_name, 'loan_size_band' AS column_name, (SELECT count(*) FROM loan_facts WHERE loan_size_band IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'date_key' AS column_name, (SELECT count(*) FROM dim_date WHERE date_key IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'full_date' AS column_name, (SELECT count(*) FROM dim_date WHERE full_date IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'year' AS column_name, (SELECT count(*) FROM dim_date WHERE year IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'quarter_num' AS column_name, (SELECT count(*) FROM dim_date WHERE quarter_num IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'quarter_label' AS column_name, (SELECT count(*) FROM dim_date WHERE quarter_label IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'month' AS column_name, (SELECT count(*) FROM dim_date WHERE month IS NULL) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'month_name' AS column_name, (SELECT count(*) FROM dim_date WHERE month_name IS NULL) AS violations
UNION ALL
SELECT 'dim_grade' AS table_name, 'not_null' AS check_name, 'grade_key' AS column_name, (SELECT count(*) FROM dim_grade WHERE grade_key IS NULL) AS violations
UNION ALL
SELECT 'dim_grade' AS table_name, 'not_null' AS check_name, 'sub_grade' AS column_name, (SELECT count(*) FROM dim_grade WHERE sub_grade IS NULL) AS violations
UNION ALL
SELECT 'dim_grade' AS table_name, 'not_null' AS check_name, 'grade' AS column_name, (SELECT count(*) FROM dim_grade WHERE grade IS NULL) AS violations
UNION ALL
SELECT 'dim_grade' AS table_name, 'not_null' AS check_name, 'grade_num' AS column_name, (SELECT count(*) FROM dim_grade WHERE grade_num IS NULL) AS violations
UNION ALL
SELECT 'dim_purpose' AS table_name, 'not_null' AS check_name, 'purpose_key' AS column_name, (SELECT count(*) FROM dim_purpose WHERE purpose_key IS NULL) AS violations
UNION ALL
SELECT 'dim_purpose' AS table_name, 'not_null' AS check_name, 'purpose' AS column_name, (SELECT count(*) FROM dim_purpose WHERE purpose IS NULL) AS violations
UNION ALL
SELECT 'dim_ownership' AS table_name, 'not_null' AS check_name, 'ownership_key' AS column_name, (SELECT count(*) FROM dim_ownership WHERE ownership_key IS NULL) AS violations
UNION ALL
SELECT 'dim_ownership' AS table_name, 'not_null' AS check_name, 'home_ownership' AS column_name, (SELECT count(*) FROM dim_ownership WHERE home_ownership IS NULL) AS violations
UNION ALL
SELECT 'dim_status' AS table_name, 'not_null' AS check_name, 'status_key' AS column_name, (SELECT count(*) FROM dim_status WHERE status_key IS NULL) AS violations
UNION ALL
SELECT 'dim_status' AS table_name, 'not_null' AS check_name, 'loan_status' AS column_name, (SELECT count(*) FROM dim_status WHERE loan_status IS NULL) AS violations
UNION ALL
SELECT 'dim_status' AS table_name, 'not_null' AS check_name, 'is_risk' AS column_name, (SELECT count(*) FROM dim_status WHERE is_risk IS NULL) AS violations
UNION ALL
SELECT 'dim_status' AS table_name, 'not_null' AS check_name, 'risk_label' AS column_name, (SELECT count(*) FROM dim_status WHERE risk_label IS NULL) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'too_long' AS check_name, 'term_label' AS column_name, (SELECT count(*) FROM loan_facts WHERE length(term_label) > 12) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'too_long' AS check_name, 'emp_length' AS column_name, (SELECT count(*) FROM loan_facts WHERE length(emp_length) > 10) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'too_long' AS check_name, 'dti_band' AS column_name, (SELECT count(*) FROM loan_facts WHERE length(dti_band) > 20) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'too_long' AS check_name, 'income_band' AS column_name, (SELECT count(*) FROM loan_facts WHERE length(income_band) > 20) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'too_long' AS check_name, 'loan_size_band' AS column_name, (SELECT count(*) FROM loan_facts WHERE length(loan_size_band) > 20) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'orphan_key' AS check_name, 'date_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date)) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'orphan_key' AS check_name, 'grade_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE grade_key IS NULL OR grade_key NOT IN (SELECT grade_key FROM dim_grade)) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'orphan_key' AS check_name, 'purpose_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE purpose_key IS NULL OR purpose_key NOT IN (SELECT purpose_key FROM dim_purpose)) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'orphan_key' AS check_name, 'ownership_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE ownership_key IS NULL OR ownership_key NOT IN (SELECT ownership_key FROM dim_ownership)) AS violations
UNION ALL
SELECT 'loan_facts' AS table_name, 'orphan_key' AS check_name, 'status_key' AS column_name, (SELECT count(*) FROM loan_facts WHERE status_key IS NULL OR status_key NOT IN (SELECT status_key FROM dim_status)) AS violations
) WHERE violations > 0
