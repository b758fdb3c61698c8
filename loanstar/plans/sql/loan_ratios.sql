WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
),
c AS (SELECT loan_id, CAST(loan_amnt * 100 AS HUGEINT) AS amt, CAST(CASE WHEN annual_inc IS NULL THEN NULL ELSE least(annual_inc, 250000) END * 100 AS HUGEINT) AS inc,
             CAST(total_rec_prncp * 100 AS HUGEINT) AS prn FROM lines)
SELECT loan_id, CAST(CAST(CAST(sign(100 * amt) * ((2 * abs(100 * amt) * 100 + (inc)) // nullif(2 * (inc), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS DECIMAL(10,2)) AS loan_to_income_pct,
       CAST(CAST(CAST(sign(100 * prn) * ((2 * abs(100 * prn) * 100 + (amt)) // nullif(2 * (amt), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS DECIMAL(10,2)) AS repayment_progress_pct
FROM c
