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
g AS (SELECT income_band, count(*) AS borrower_count FROM detail GROUP BY income_band),
t AS (SELECT *, sum(borrower_count) OVER () AS total FROM g)
SELECT income_band, borrower_count, CAST(borrower_count AS DOUBLE) / total AS borrower_share,
       CAST(CASE WHEN income_band = 'Under 30K' THEN 1 WHEN income_band = '30–50K' THEN 2 WHEN income_band = '50–75K' THEN 3 WHEN income_band = '75–100K' THEN 4 WHEN income_band = 'Over 100K' THEN 5 ELSE 0 END AS INTEGER) AS band_rank,
       borrower_count || ' borrowers (' || printf('%.1f', CAST(CAST((2 * 1000 * borrower_count + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1))) || '% of portfolio)' AS tooltip
FROM t
