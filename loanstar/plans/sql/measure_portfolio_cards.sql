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
SELECT count(*) AS total_loans, count(*) FILTER (WHERE is_risk = 1) AS at_risk_loans,
       count(*) FILTER (WHERE is_risk = 0) AS good_standing_loans,
       coalesce(CAST(count(*) FILTER (WHERE is_risk = 1) AS DOUBLE) / nullif(count(*), 0), 0) AS at_risk_rate,
       CAST(sum(loan_amnt) AS DOUBLE) AS total_originated, avg(loan_amnt) AS avg_loan_amount,
       avg(int_rate) AS avg_interest_rate, avg(dti) AS avg_dti, CAST(sum(total_pymnt) AS DOUBLE) AS total_payments_received,
       CAST(sum(total_rec_int) AS DOUBLE) AS total_interest_earned, CAST(sum(total_rec_prncp) AS DOUBLE) AS total_principal_received,
       CAST(sum(out_prncp) AS DOUBLE) AS total_outstanding_principal, CAST(sum(recoveries) AS DOUBLE) AS total_recoveries,
       CAST(sum(collection_recovery_fee) AS DOUBLE) AS total_collection_fees, avg(repayment_progress_pct) AS avg_repayment_progress
FROM detail
