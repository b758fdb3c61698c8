WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
),
sp AS (SELECT trim(loan_status) AS label, count(*) AS n FROM lines WHERE loan_status IS NOT NULL AND trim(loan_status) <> ''
       GROUP BY trim(loan_status)),
best AS (SELECT lower(label) AS folded, arg_min(label, (-n, label)) AS label FROM sp GROUP BY lower(label))
SELECT CAST(row_number() OVER (ORDER BY folded) AS BIGINT) AS status_key, label AS loan_status,
       CAST(CASE WHEN folded = 'current' THEN 0 ELSE 1 END AS SMALLINT) AS is_risk,
       CASE WHEN folded = 'current' THEN 'Good Standing' ELSE 'At Risk' END AS risk_label
FROM best
