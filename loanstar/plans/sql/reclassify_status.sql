WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
st AS (SELECT status_key, loan_status,
              CAST(CASE WHEN lower(trim(loan_status)) = 'in grace period' THEN 0 ELSE is_risk END AS SMALLINT) AS is_risk
       FROM dim_status),
g AS (SELECT s.loan_status, s.is_risk, count(*) AS loan_count FROM fact f JOIN st s ON f.status_key = s.status_key
      GROUP BY s.loan_status, s.is_risk)
SELECT loan_status, is_risk, loan_count,
       CAST(CAST(sign(100 * CAST(sum(CASE WHEN is_risk = 1 THEN loan_count ELSE 0 END) OVER () AS HUGEINT)) * ((2 * abs(100 * CAST(sum(CASE WHEN is_risk = 1 THEN loan_count ELSE 0 END) OVER () AS HUGEINT)) * 100 + (CAST(sum(loan_count) OVER () AS HUGEINT))) // nullif(2 * (CAST(sum(loan_count) OVER () AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS at_risk_pct_after
FROM g ORDER BY loan_status
