WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT count(*) AS total_loans, coalesce(sum(is_risk), 0) AS at_risk, CAST(CAST(sign(sum(CAST(loan_amnt * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(loan_amnt * 100 AS HUGEINT))) * 1 + (100)) // nullif(2 * (100), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS total_originated,
       CAST(sum(total_rec_int) AS DECIMAL(38,2)) AS interest_earned, CAST(CAST(sign(100 * CAST(coalesce(sum(is_risk), 0) AS HUGEINT)) * ((2 * abs(100 * CAST(coalesce(sum(is_risk), 0) AS HUGEINT)) * 10 + (CAST(count(*) AS HUGEINT))) // nullif(2 * (CAST(count(*) AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS at_risk_pct
FROM fact f JOIN dim_status s ON f.status_key = s.status_key
