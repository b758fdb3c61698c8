WITH first_lines AS (
    SELECT * FROM loan_export QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) = 1
),
clean AS (
    SELECT *, upper(trim(sub_grade)) AS sub, lower(trim(issue_d)) AS issued, nullif(regexp_extract(trim(term), '^[0-9]+'), '') AS months,
           nullif(trim(purpose), '') AS goal, nullif(trim(home_ownership), '') AS home, nullif(trim(loan_status), '') AS status, least(annual_inc, 250000) AS income
    FROM first_lines
),
fit AS (
    SELECT * FROM clean
    WHERE regexp_full_match(issued, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') AND regexp_full_match(sub, '[A-G][1-5]')
      AND CAST(months AS INTEGER) <= 127
      AND length(goal) <= 50 AND length(home) <= 20 AND length(status) <= 30 AND coalesce(length(trim(emp_length)), 0) <= 10
      AND loan_amnt < 1e8 AND installment < 1e8 AND collection_recovery_fee < 1e8
      AND annual_inc < 1e10 AND out_prncp < 1e10 AND total_pymnt < 1e10 AND total_rec_prncp < 1e10 AND total_rec_int < 1e10 AND recoveries < 1e10
      AND int_rate < 1e3 AND dti < 1e4 AND coalesce(revol_util, 0) < 1e4 AND delinq_2yrs <= 127 AND total_acc <= 32767
      AND income <> 0 AND loan_amnt <> 0
      AND round(100 * CAST(loan_amnt AS DOUBLE) / income, 2) < 1e4 AND round(100 * CAST(total_rec_prncp AS DOUBLE) / loan_amnt, 2) < 1e4
)
SELECT left(sub, 1) AS grade, count(*) AS loan_count, count(*) FILTER (WHERE lower(status) <> 'current') AS at_risk_count,
       CAST((2 * 10000 * CAST(count(*) FILTER (WHERE lower(status) <> 'current') AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01 AS at_risk_pct,
       CAST(sum(loan_amnt) AS DECIMAL(38, 2)) AS total_originated, CAST(sum(total_rec_int) AS DECIMAL(38, 2)) AS interest_earned
FROM fit GROUP BY ALL ORDER BY grade
