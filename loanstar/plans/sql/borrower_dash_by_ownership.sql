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
g AS (SELECT home_ownership, count(*) AS borrower_count, CAST(CAST(sign(sum(CAST(annual_inc_capped * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(annual_inc_capped * 100 AS HUGEINT))) * 1 + (100 * count(annual_inc_capped))) // nullif(2 * (100 * count(annual_inc_capped)), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS avg_income
      FROM detail GROUP BY home_ownership)
SELECT home_ownership, borrower_count,
       CAST(CAST(sign(100 * CAST(borrower_count AS HUGEINT)) * ((2 * abs(100 * CAST(borrower_count AS HUGEINT)) * 100 + (CAST(sum(borrower_count) OVER () AS HUGEINT))) // nullif(2 * (CAST(sum(borrower_count) OVER () AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS pct_of_portfolio,
       avg_income
FROM g ORDER BY borrower_count DESC
