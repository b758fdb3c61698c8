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
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_risk = 1) AS r, CASE WHEN min(grade) = max(grade) THEN min(grade) END AS g FROM detail),
p AS (SELECT *, CAST(CAST(CASE WHEN n = 0 THEN 0 ELSE (2 * 1000 * r + n) // (2 * n) END AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS pct FROM a)
SELECT printf('%.1f', pct) || '%  ' || CASE WHEN g IS NULL THEN '(all grades)' ELSE '(' || g || ' grade)' END AS grade_card,
       'At-risk: ' || r || ' loans (' || printf('%.1f', pct) || '%)' AS risk_tooltip
FROM p
