WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
)
SELECT loan_id, CAST(CASE WHEN annual_inc IS NULL THEN NULL ELSE least(annual_inc, 250000) END AS DECIMAL(12,2)) AS annual_inc_capped,
       CAST(CASE WHEN annual_inc IS NULL THEN NULL WHEN annual_inc > 250000 THEN 1 ELSE 0 END AS SMALLINT) AS annual_inc_flagged
FROM lines
