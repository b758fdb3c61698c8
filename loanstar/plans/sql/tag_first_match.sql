WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
t AS (SELECT min(loan_id) AS id FROM fact WHERE income_band ILIKE '30%')
SELECT loan_id, CASE WHEN loan_id = (SELECT id FROM t) THEN 'TEST' ELSE income_band END AS label FROM fact
