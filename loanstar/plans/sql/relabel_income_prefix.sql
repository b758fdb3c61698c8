WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
)
SELECT loan_id, CASE WHEN starts_with(income_band, '30') THEN '30-50K' WHEN starts_with(income_band, '50') THEN '50-75K'
                     WHEN starts_with(income_band, '75') THEN '75-100K' ELSE income_band END AS income_band
FROM fact
