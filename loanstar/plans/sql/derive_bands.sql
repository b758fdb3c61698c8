WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
)
SELECT loan_id,
       CASE WHEN dti IS NULL THEN NULL WHEN dti < 10 THEN 'Low (0–10)' WHEN dti < 20 THEN 'Medium (10–20)'
            WHEN dti < 30 THEN 'High (20–30)' ELSE 'Very High (30+)' END AS dti_band,
       CASE WHEN annual_inc IS NULL THEN NULL WHEN annual_inc < 30000 THEN 'Under 30K' WHEN annual_inc < 50000 THEN '30–50K'
            WHEN annual_inc < 75000 THEN '50–75K' WHEN annual_inc < 100000 THEN '75–100K' ELSE 'Over 100K' END AS income_band,
       CASE WHEN loan_amnt IS NULL THEN NULL WHEN loan_amnt < 5000 THEN 'Small (<5K)' WHEN loan_amnt < 10000 THEN 'Medium (5–10K)'
            WHEN loan_amnt < 20000 THEN 'Large (10–20K)' ELSE 'Very Large (20K+)' END AS loan_size_band
FROM lines
