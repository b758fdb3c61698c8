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
req AS (SELECT request_id, upper(nullif(trim(grade_arg), '')) AS grade_used FROM report_requests WHERE page = 'risk')
SELECT r.request_id, r.grade_used, count(d.loan_id) AS total_loans, coalesce(sum(d.is_risk), 0) AS at_risk_loans,
       CAST(CAST(sign(100 * CAST(coalesce(sum(d.is_risk), 0) AS HUGEINT)) * ((2 * abs(100 * CAST(coalesce(sum(d.is_risk), 0) AS HUGEINT)) * 100 + (CAST(count(d.loan_id) AS HUGEINT))) // nullif(2 * (CAST(count(d.loan_id) AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS at_risk_pct
FROM req r LEFT JOIN detail d ON r.grade_used IS NULL OR upper(d.grade) = r.grade_used
GROUP BY r.request_id, r.grade_used
