WITH RECURSIVE loans AS (
    SELECT is_risk, CAST(out_prncp * 100 AS BIGINT) AS balance, CAST(installment * 100 AS BIGINT) AS instalment, CAST(int_rate * 100 AS BIGINT) AS rate,
           greatest(CAST(full_date AS DATE) + to_months(CAST(term_months AS INTEGER)), first) AS ends, first
    FROM (SELECT * FROM loan_facts QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY line_no) = 1)
    JOIN dim_date USING (date_key) JOIN dim_status USING (status_key), (SELECT max(full_date) + INTERVAL 1 MONTH AS first FROM dim_date)
    WHERE out_prncp > 0 AND int_rate IS NOT NULL AND installment IS NOT NULL
),
due AS (
    SELECT is_risk, first AS month, ends, instalment, rate, balance, (2 * balance * rate + 120000) // 240000 AS interest FROM loans
    UNION ALL
    SELECT is_risk, month + INTERVAL 1 MONTH, ends, instalment, rate, rest, (2 * rest * rate + 120000) // 240000
    FROM (SELECT *, CASE WHEN month >= ends THEN 0 ELSE balance - least(instalment - interest, balance) END AS rest FROM due) WHERE rest <> 0
)
SELECT CAST(month AS DATE) AS due_month, is_risk, count(*) AS paying_loans, CAST(sum(interest) AS DECIMAL(38, 0)) * 0.01 AS interest_due,
       CAST(sum(CASE WHEN month >= ends THEN balance ELSE least(instalment - interest, balance) END) AS DECIMAL(38, 0)) * 0.01 AS principal_due
FROM due GROUP BY ALL ORDER BY due_month, is_risk
