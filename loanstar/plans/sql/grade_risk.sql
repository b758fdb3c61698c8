WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT g.grade, count(*) AS loan_count, coalesce(sum(is_risk), 0) AS at_risk_count, CAST(CAST(sign(100 * CAST(coalesce(sum(is_risk), 0) AS HUGEINT)) * ((2 * abs(100 * CAST(coalesce(sum(is_risk), 0) AS HUGEINT)) * 100 + (CAST(count(*) AS HUGEINT))) // nullif(2 * (CAST(count(*) AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS at_risk_pct,
       CAST(CAST(sign(sum(CAST(int_rate * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(int_rate * 100 AS HUGEINT))) * 100 + (100 * count(int_rate))) // nullif(2 * (100 * count(int_rate)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_int_rate, CAST(CAST(sign(sum(CAST(dti * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(dti * 100 AS HUGEINT))) * 100 + (100 * count(dti))) // nullif(2 * (100 * count(dti)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_dti
FROM fact f JOIN dim_grade g ON f.grade_key = g.grade_key JOIN dim_status s ON f.status_key = s.status_key
GROUP BY g.grade, g.grade_num ORDER BY g.grade_num
