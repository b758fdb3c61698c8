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
),
a AS (SELECT sum(CAST(loan_amnt * 100 AS HUGEINT)) AS amt, sum(CAST(total_rec_int * 100 AS HUGEINT)) AS intr, sum(CAST(out_prncp * 100 AS HUGEINT)) AS outs,
             sum(total_rec_prncp) AS prn, sum(loan_amnt) AS amt_d, sum(total_rec_int) AS int_d,
             sum(loan_amnt) FILTER (WHERE is_risk = 1) AS risk_amt, sum(recoveries) FILTER (WHERE is_risk = 1) AS risk_rec
      FROM detail)
SELECT coalesce(CAST(prn AS DOUBLE) / nullif(CAST(amt_d AS DOUBLE), 0), 0) AS principal_recovery_rate,
       coalesce(CAST(int_d AS DOUBLE) / nullif(CAST(amt_d AS DOUBLE), 0), 0) AS net_yield,
       CAST(risk_amt AS DOUBLE) AS at_risk_value,
       coalesce(CAST(risk_rec AS DOUBLE) / nullif(CAST(risk_amt AS DOUBLE), 0), 0) AS at_risk_recovery_rate,
       '$' || format('{:,.1f}', CAST(CAST(((2 * amt * 10 + 100000000) // 200000000) AS DECIMAL(38,0)) * 0.1 AS DOUBLE)) || 'M originated' AS originated_label,
       '$' || format('{:,.2f}', CAST(CAST(((2 * intr * 100 + 100000000) // 200000000) AS DECIMAL(38,0)) * 0.01 AS DOUBLE)) || 'M earned' AS interest_label,
       '$' || format('{:,.1f}', CAST(CAST(((2 * outs * 10 + 100000000) // 200000000) AS DECIMAL(38,0)) * 0.1 AS DOUBLE)) || 'M outstanding' AS outstanding_label
FROM a
