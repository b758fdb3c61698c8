WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
r AS (SELECT loan_id, replace(replace(replace(replace(dti_band, 'â€"', '-'), 'â€“', '-'), '–', '-'), '-', '-') AS dti_band, replace(replace(replace(replace(income_band, 'â€"', '-'), 'â€“', '-'), '–', '-'), '-', '-') AS income_band,
             replace(replace(replace(replace(loan_size_band, 'â€"', '-'), 'â€“', '-'), '–', '-'), '-', '-') AS loan_size_band FROM fact)
SELECT loan_id, dti_band,
       CASE WHEN starts_with(income_band, '30') THEN '30-50K' WHEN starts_with(income_band, '50') THEN '50-75K'
            WHEN starts_with(income_band, '75') THEN '75-100K' ELSE income_band END AS income_band,
       loan_size_band
FROM r
