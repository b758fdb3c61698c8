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
spelled AS (
    SELECT nullif(CAST(grade AS VARCHAR), 'n/a') AS grade, nullif(CAST(purpose AS VARCHAR), 'n/a') AS purpose, nullif(CAST(home_ownership AS VARCHAR), 'n/a') AS home_ownership, nullif(CAST(emp_length AS VARCHAR), 'n/a') AS emp_length, term_months AS term_months, nullif(CAST(replace(replace(replace(dti_band, 'â€"', '–'), 'â€“', '–'), '-', '–') AS VARCHAR), 'n/a') AS dti_band, nullif(CAST(replace(replace(replace(income_band, 'â€"', '–'), 'â€“', '–'), '-', '–') AS VARCHAR), 'n/a') AS income_band, nullif(CAST(replace(replace(replace(loan_size_band, 'â€"', '–'), 'â€“', '–'), '-', '–') AS VARCHAR), 'n/a') AS loan_size_band, is_risk FROM detail
)
SELECT grade, purpose, home_ownership, emp_length, term_months, dti_band, income_band, loan_size_band, count(*) AS loan_count, CAST(sum(is_risk) AS BIGINT) AS at_risk_count, CAST((20000 * CAST(sum(is_risk) AS HUGEINT) + count(*)) // nullif(2 * count(*), 0) AS DECIMAL(38, 0)) * 0.01 AS at_risk_pct
FROM spelled
GROUP BY GROUPING SETS ((grade, purpose), (grade, home_ownership), (grade, emp_length), (grade, term_months), (grade, dti_band), (grade, income_band), (grade, loan_size_band), (purpose, home_ownership), (purpose, emp_length), (purpose, term_months), (purpose, dti_band), (purpose, income_band), (purpose, loan_size_band), (home_ownership, emp_length), (home_ownership, term_months), (home_ownership, dti_band), (home_ownership, income_band), (home_ownership, loan_size_band), (emp_length, term_months), (emp_length, dti_band), (emp_length, income_band), (emp_length, loan_size_band), (term_months, dti_band), (term_months, income_band), (term_months, loan_size_band), (dti_band, income_band), (dti_band, loan_size_band), (income_band, loan_size_band), (grade, purpose, home_ownership), (grade, purpose, emp_length), (grade, purpose, term_months), (grade, purpose, dti_band), (grade, purpose, income_band), (grade, purpose, loan_size_band), (grade, home_ownership, emp_length), (grade, home_ownership, term_months), (grade, home_ownership, dti_band), (grade, home_ownership, income_band), (grade, home_ownership, loan_size_band), (grade, emp_length, term_months), (grade, emp_length, dti_band), (grade, emp_length, income_band), (grade, emp_length, loan_size_band), (grade, term_months, dti_band), (grade, term_months, income_band), (grade, term_months, loan_size_band), (grade, dti_band, income_band), (grade, dti_band, loan_size_band), (grade, income_band, loan_size_band), (purpose, home_ownership, emp_length), (purpose, home_ownership, term_months), (purpose, home_ownership, dti_band), (purpose, home_ownership, income_band), (purpose, home_ownership, loan_size_band), (purpose, emp_length, term_months), (purpose, emp_length, dti_band), (purpose, emp_length, income_band), (purpose, emp_length, loan_size_band), (purpose, term_months, dti_band), (purpose, term_months, income_band), (purpose, term_months, loan_size_band), (purpose, dti_band, income_band), (purpose, dti_band, loan_size_band), (purpose, income_band, loan_size_band), (home_ownership, emp_length, term_months), (home_ownership, emp_length, dti_band), (home_ownership, emp_length, income_band), (home_ownership, emp_length, loan_size_band), (home_ownership, term_months, dti_band), (home_ownership, term_months, income_band), (home_ownership, term_months, loan_size_band), (home_ownership, dti_band, income_band), (home_ownership, dti_band, loan_size_band), (home_ownership, income_band, loan_size_band), (emp_length, term_months, dti_band), (emp_length, term_months, income_band), (emp_length, term_months, loan_size_band), (emp_length, dti_band, income_band), (emp_length, dti_band, loan_size_band), (emp_length, income_band, loan_size_band), (term_months, dti_band, income_band), (term_months, dti_band, loan_size_band), (term_months, income_band, loan_size_band), (dti_band, income_band, loan_size_band))
HAVING (grouping(grade) = 1 OR grade IS NOT NULL) AND (grouping(purpose) = 1 OR purpose IS NOT NULL) AND (grouping(home_ownership) = 1 OR home_ownership IS NOT NULL) AND (grouping(emp_length) = 1 OR emp_length IS NOT NULL) AND (grouping(term_months) = 1 OR term_months IS NOT NULL) AND (grouping(dti_band) = 1 OR dti_band IS NOT NULL) AND (grouping(income_band) = 1 OR income_band IS NOT NULL) AND (grouping(loan_size_band) = 1 OR loan_size_band IS NOT NULL)
   AND count(*) * 100 >= (SELECT count(*) FROM spelled)
ORDER BY at_risk_pct DESC, loan_count DESC
