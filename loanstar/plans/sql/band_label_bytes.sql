WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT DISTINCT dti_band AS label, upper(hex(encode(dti_band))) AS label_hex FROM fact WHERE dti_band IS NOT NULL
