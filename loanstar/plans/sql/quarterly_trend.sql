WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT d.quarter_label, count(*) AS loan_count, CAST(CAST(sign(sum(CAST(loan_amnt * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(loan_amnt * 100 AS HUGEINT))) * 1 + (100)) // nullif(2 * (100), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS total_originated,
       CAST(sum(total_pymnt) AS DECIMAL(38,2)) AS total_payments_received, CAST(sum(total_rec_int) AS DECIMAL(38,2)) AS interest_earned,
       CAST(sum(recoveries) AS DECIMAL(38,2)) AS recoveries
FROM fact f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.quarter_label, d.year, d.quarter_num ORDER BY d.year, d.quarter_num
