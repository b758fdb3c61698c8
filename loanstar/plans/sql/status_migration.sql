WITH lines AS (
    SELECT e.loan_id, e.batch_id, e.line_no, e.total_pymnt, coalesce(s.loan_status, trim(e.loan_status)) AS status
    FROM (SELECT DISTINCT ON (batch_id, line_no) * FROM loan_export) e LEFT JOIN dim_status s ON lower(trim(e.loan_status)) = lower(s.loan_status)
),
moved AS (
    SELECT lag(status) OVER history AS from_status, status AS to_status, total_pymnt - lag(total_pymnt) OVER history AS paid, row_number() OVER history AS nth
    FROM lines WINDOW history AS (PARTITION BY loan_id ORDER BY batch_id, line_no)
),
counted AS (
    SELECT from_status, to_status, count(*) AS moves, CAST(sum(paid) AS DECIMAL(38, 2)) AS payments_between FROM moved WHERE nth > 1 GROUP BY ALL
)
SELECT from_status, to_status, moves, CAST((20000 * CAST(moves AS HUGEINT) + CAST(sum(moves) OVER (PARTITION BY from_status) AS HUGEINT)) // nullif(2 * CAST(sum(moves) OVER (PARTITION BY from_status) AS HUGEINT), 0) AS DECIMAL(38, 0)) * 0.01 AS pct_of_from, payments_between
FROM counted ORDER BY from_status, to_status
