WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT loan_id, CASE dti_band WHEN 'Low (0â€"10)' THEN 'Low (0-10)' WHEN 'Medium (10â€"20)' THEN 'Medium (10-20)'
                             WHEN 'High (20â€"30)' THEN 'High (20-30)' ELSE dti_band END AS dti_band
FROM fact
