WITH lines AS (SELECT DISTINCT * FROM loan_facts),
firsts AS (SELECT loan_id, min(line_no) AS first_line FROM lines GROUP BY loan_id),
r AS (
    SELECT l.line_no, 'duplicate_key' AS reason, l.loan_id FROM lines l JOIN firsts f ON l.loan_id = f.loan_id WHERE l.line_no > f.first_line
    UNION ALL
    SELECT line_no, 'orphan_key', loan_id FROM lines
    WHERE date_key NOT IN (SELECT date_key FROM dim_date) OR grade_key NOT IN (SELECT grade_key FROM dim_grade)
       OR purpose_key NOT IN (SELECT purpose_key FROM dim_purpose) OR ownership_key NOT IN (SELECT ownership_key FROM dim_ownership)
       OR status_key NOT IN (SELECT status_key FROM dim_status)
       OR date_key IS NULL OR grade_key IS NULL OR purpose_key IS NULL OR ownership_key IS NULL OR status_key IS NULL
    UNION ALL
    SELECT line_no, 'null_required', loan_id FROM lines WHERE loan_id IS NULL OR date_key IS NULL OR grade_key IS NULL OR purpose_key IS NULL OR ownership_key IS NULL OR status_key IS NULL OR term_months IS NULL OR term_label IS NULL OR loan_amnt IS NULL OR int_rate IS NULL OR installment IS NULL OR annual_inc IS NULL OR annual_inc_capped IS NULL OR annual_inc_flagged IS NULL OR dti IS NULL OR dti_band IS NULL OR out_prncp IS NULL OR total_pymnt IS NULL OR total_rec_prncp IS NULL OR total_rec_int IS NULL OR recoveries IS NULL OR collection_recovery_fee IS NULL OR delinq_2yrs IS NULL OR total_acc IS NULL OR loan_to_income_pct IS NULL OR repayment_progress_pct IS NULL OR income_band IS NULL OR loan_size_band IS NULL
    UNION ALL
    SELECT line_no, 'too_long', loan_id FROM lines
    WHERE length(term_label) > 12 OR length(emp_length) > 10 OR length(dti_band) > 20 OR length(income_band) > 20 OR length(loan_size_band) > 20
)
SELECT line_no, reason, loan_id FROM r
