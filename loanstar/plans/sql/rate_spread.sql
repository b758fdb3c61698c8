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
sums AS (SELECT grade,
                sum(CAST(int_rate * 100 AS HUGEINT)) FILTER (WHERE is_risk = 0) AS ca,
                count(int_rate) FILTER (WHERE is_risk = 0) AS cb,
                sum(CAST(int_rate * 100 AS HUGEINT)) FILTER (WHERE is_risk = 1) AS ra,
                count(int_rate) FILTER (WHERE is_risk = 1) AS rb
         FROM detail GROUP BY grade)
SELECT grade,
       CAST(CAST(sign(ca) * ((2 * abs(ca) * 100 + (100 * cb)) // nullif(2 * (100 * cb), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_rate_current,
       CAST(CAST(sign(ra) * ((2 * abs(ra) * 100 + (100 * rb)) // nullif(2 * (100 * rb), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_rate_at_risk,
       CAST(CAST(sign((ra * cb - ca * rb)) * ((2 * abs((ra * cb - ca * rb)) * 100 + (100 * rb * cb)) // nullif(2 * (100 * rb * cb), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS rate_spread
FROM sums ORDER BY grade
