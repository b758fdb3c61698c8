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
rows_ AS (SELECT CASE WHEN replace(replace(replace(income_band, 'â€"', '–'), 'â€“', '–'), '-', '–') IN ('Under 30K', '30–50K', '50–75K', '75–100K', 'Over 100K') THEN replace(replace(replace(income_band, 'â€"', '–'), 'â€“', '–'), '-', '–') ELSE income_band END AS band, annual_inc_capped, loan_amnt, loan_to_income_pct FROM detail)
SELECT band AS income_band, count(*) AS borrower_count, CAST(CAST(sign(sum(CAST(annual_inc_capped * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(annual_inc_capped * 100 AS HUGEINT))) * 1 + (100 * count(annual_inc_capped))) // nullif(2 * (100 * count(annual_inc_capped)), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS avg_income,
       CAST(CAST(sign(sum(CAST(loan_amnt * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(loan_amnt * 100 AS HUGEINT))) * 1 + (100 * count(loan_amnt))) // nullif(2 * (100 * count(loan_amnt)), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS avg_loan_amnt, CAST(CAST(sign(sum(CAST(loan_to_income_pct * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(loan_to_income_pct * 100 AS HUGEINT))) * 10 + (100 * count(loan_to_income_pct))) // nullif(2 * (100 * count(loan_to_income_pct)), 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS avg_lti_pct
FROM rows_ GROUP BY band ORDER BY CAST(CASE WHEN band = 'Under 30K' THEN 1 WHEN band = '30–50K' THEN 2 WHEN band = '50–75K' THEN 3 WHEN band = '75–100K' THEN 4 ELSE 5 END AS INTEGER)
