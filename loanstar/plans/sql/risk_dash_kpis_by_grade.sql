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
asked AS (
    SELECT DISTINCT grade AS asked, grade AS of FROM dim_grade UNION ALL SELECT DISTINCT 'All', grade FROM dim_grade
)
SELECT asked AS grade, count(loan_id) AS total_loans, CAST(coalesce(sum(is_risk), 0) AS BIGINT) AS at_risk_loans,
       CAST((20000 * CAST(sum(is_risk) AS HUGEINT) + count(loan_id)) // nullif(2 * count(loan_id), 0) AS DECIMAL(38, 0)) * 0.01 AS at_risk_pct, CAST((2 * sum(CAST(int_rate * 100 AS HUGEINT)) + count(int_rate)) // nullif(2 * count(int_rate), 0) AS DECIMAL(38, 0)) * 0.01 AS avg_int_rate, CAST((2 * sum(CAST(dti * 100 AS HUGEINT)) + count(dti)) // nullif(2 * count(dti), 0) AS DECIMAL(38, 0)) * 0.01 AS avg_dti, CAST((sum(CAST(loan_amnt * 100 AS HUGEINT)) + 50) // 100 AS DECIMAL(38, 0)) AS total_originated
FROM asked LEFT JOIN detail ON grade = of
GROUP BY asked ORDER BY asked = 'All', asked
