WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT full_date AS issue_date, quarter_label, grade, count(*) AS loan_count, CAST((sum(CAST(loan_amnt * 100 AS HUGEINT)) + 50) // 100 AS DECIMAL(38, 0)) AS total_originated,
       CAST(sum(total_pymnt) AS DECIMAL(38, 2)) AS total_payments_received, CAST((2 * sum(CAST(repayment_progress_pct * 100 AS HUGEINT)) + count(repayment_progress_pct)) // nullif(2 * count(repayment_progress_pct), 0) AS DECIMAL(38, 0)) * 0.01 AS avg_repayment_progress
FROM fact JOIN dim_date USING (date_key) JOIN dim_grade USING (grade_key)
GROUP BY full_date, quarter_label, grade, grade_num ORDER BY issue_date, grade_num
