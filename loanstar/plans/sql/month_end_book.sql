WITH lines AS (
    SELECT DISTINCT ON (batch_id, line_no) *, date_trunc('month', exported_at) AS month FROM loan_export
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM lines
),
book AS (
    SELECT m, lines.* FROM months JOIN lines ON month <= m QUALIFY row_number() OVER (PARTITION BY m, loan_id ORDER BY batch_id DESC, line_no DESC) = 1
),
totals AS (
    SELECT m, count(*) AS n, count(*) FILTER (WHERE lower(trim(loan_status)) <> 'current') AS risky,
           CAST(coalesce(sum(out_prncp), 0) AS DECIMAL(38, 2)) AS outstanding, CAST(coalesce(sum(total_pymnt), 0) AS DECIMAL(38, 2)) AS paid
    FROM book GROUP BY m
)
SELECT CAST(last_day(m) AS DATE) AS month_end, n AS loan_count, CAST((20000 * CAST(risky AS HUGEINT) + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS at_risk_pct,
       outstanding AS outstanding_principal, paid AS payments_to_date, paid - lag(paid, 1, 0) OVER (ORDER BY m) AS payments_in_month
FROM totals ORDER BY month_end
