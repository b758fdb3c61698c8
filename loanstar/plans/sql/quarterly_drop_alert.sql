WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
q AS (SELECT d.quarter_label, d.year, d.quarter_num, sum(f.total_pymnt) AS payments
      FROM fact f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.quarter_label, d.year, d.quarter_num),
l AS (SELECT *, lag(payments) OVER (ORDER BY year, quarter_num) AS prior FROM q)
SELECT quarter_label, CAST(payments AS DECIMAL(38,2)) AS payments, CAST(prior AS DECIMAL(38,2)) AS prior_payments,
       CAST(CAST(sign(100 * CAST((payments - prior) * 100 AS HUGEINT)) * ((2 * abs(100 * CAST((payments - prior) * 100 AS HUGEINT)) * 100 + (CAST(prior * 100 AS HUGEINT))) // nullif(2 * (CAST(prior * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS change_pct
FROM l WHERE prior IS NOT NULL AND payments * 10 < prior * 9
ORDER BY year, quarter_num
