WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
detail AS (
    SELECT f.*, d.full_date AS issue_date, d.year AS issue_year, d.quarter_label AS issue_quarter,
           d.month_name AS issue_month, g.grade, g.sub_grade, g.grade_num, p.purpose, o.home_ownership,
           s.loan_status, s.is_risk, s.risk_label
    FROM fact f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_grade g ON f.grade_key = g.grade_key
    JOIN dim_purpose p ON f.purpose_key = p.purpose_key
    JOIN dim_ownership o ON f.ownership_key = o.ownership_key
    JOIN dim_status s ON f.status_key = s.status_key
)
SELECT loan_id, issue_date, issue_year, issue_quarter, issue_month, grade, sub_grade, grade_num, purpose, home_ownership, loan_status, is_risk, risk_label, term_months, term_label, loan_amnt, int_rate, installment, emp_length, emp_length_num, annual_inc, annual_inc_capped, dti, dti_band, income_band, loan_size_band, loan_to_income_pct, out_prncp, total_pymnt, total_rec_prncp, total_rec_int, recoveries, collection_recovery_fee, repayment_progress_pct, delinq_2yrs, revol_util, total_acc
FROM detail
