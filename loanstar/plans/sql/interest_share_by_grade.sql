WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
g AS (SELECT g.grade, g.grade_num, count(*) AS loan_count, CAST(CAST(sign(sum(CAST(loan_amnt * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(loan_amnt * 100 AS HUGEINT))) * 1 + (100)) // nullif(2 * (100), 0)) AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS total_originated,
             CAST(sum(total_rec_int) AS DECIMAL(38,2)) AS total_interest_earned, CAST(CAST(sign(sum(CAST(repayment_progress_pct * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(repayment_progress_pct * 100 AS HUGEINT))) * 100 + (100 * count(repayment_progress_pct))) // nullif(2 * (100 * count(repayment_progress_pct)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_repayment_progress
      FROM fact f JOIN dim_grade g ON f.grade_key = g.grade_key GROUP BY g.grade, g.grade_num)
SELECT grade, loan_count, total_originated, total_interest_earned,
       CAST(CAST(sign(100 * CAST(total_interest_earned * 100 AS HUGEINT)) * ((2 * abs(100 * CAST(total_interest_earned * 100 AS HUGEINT)) * 100 + (CAST(sum(total_interest_earned) OVER () * 100 AS HUGEINT))) // nullif(2 * (CAST(sum(total_interest_earned) OVER () * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS interest_share_pct,
       avg_repayment_progress
FROM g ORDER BY grade_num
