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
g AS (SELECT grade, count(*) AS total_loans, count(*) FILTER (WHERE is_risk = 1) AS at_risk_loans,
             avg(int_rate) FILTER (WHERE is_risk = 1) AS avg_rate_at_risk, avg(int_rate) FILTER (WHERE is_risk = 0) AS avg_rate_current
      FROM detail GROUP BY grade)
SELECT grade, total_loans, at_risk_loans, coalesce(CAST(at_risk_loans AS DOUBLE) / nullif(total_loans, 0), 0) AS at_risk_rate,
       CASE WHEN CAST(at_risk_loans AS DOUBLE) / total_loans > 0.10 THEN 'High Risk'
            WHEN CAST(at_risk_loans AS DOUBLE) / total_loans > 0.05 THEN 'Moderate' ELSE 'Low Risk' END AS risk_flag,
       avg_rate_at_risk, avg_rate_current,
       CASE WHEN avg_rate_at_risk IS NULL AND avg_rate_current IS NULL THEN NULL
            ELSE coalesce(avg_rate_at_risk, 0) - coalesce(avg_rate_current, 0) END AS rate_spread
FROM g ORDER BY grade
