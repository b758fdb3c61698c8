WITH older AS (SELECT DISTINCT loan_id FROM loan_export WHERE exported_at < TIMESTAMP '2026-01-01 00:00:00'),
newer AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_
          FROM loan_export WHERE exported_at >= TIMESTAMP '2026-01-01 00:00:00')
SELECT * EXCLUDE (rn_) FROM newer WHERE rn_ = 1 AND loan_id NOT IN (SELECT loan_id FROM older)
