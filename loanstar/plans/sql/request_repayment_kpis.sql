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
req AS (SELECT request_id, upper(nullif(trim(grade_arg), '')) AS g, nullif(trim(term_arg), '') AS t
        FROM report_requests WHERE page = 'repayment')
SELECT r.request_id, count(d.loan_id) AS loan_count, CAST(CAST(sign(sum(CAST(d.loan_amnt * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(d.loan_amnt * 100 AS HUGEINT))) * 1 + (100)) // nullif(2 * (100), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS total_originated,
       CAST(sum(d.total_rec_int) AS DECIMAL(38,2)) AS interest_earned,
       CAST(sum(d.out_prncp) AS DECIMAL(38,2)) AS outstanding_principal
FROM req r LEFT JOIN detail d
  ON (r.g IS NULL OR upper(d.grade) = r.g) AND (r.t IS NULL OR d.term_months = TRY_CAST(r.t AS INTEGER))
GROUP BY r.request_id
