WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
rows_ AS (SELECT CASE WHEN replace(replace(replace(f.dti_band, 'â€"', '–'), 'â€“', '–'), '-', '–') IN ('Low (0–10)', 'Medium (10–20)', 'High (20–30)', 'Very High (30+)') THEN replace(replace(replace(f.dti_band, 'â€"', '–'), 'â€“', '–'), '-', '–') ELSE f.dti_band END AS band, f.dti, s.is_risk
          FROM fact f JOIN dim_status s ON f.status_key = s.status_key)
SELECT band AS dti_band, count(*) AS loan_count, coalesce(sum(is_risk), 0) AS at_risk_count, CAST(CAST(sign(100 * CAST(coalesce(sum(is_risk), 0) AS HUGEINT)) * ((2 * abs(100 * CAST(coalesce(sum(is_risk), 0) AS HUGEINT)) * 100 + (CAST(count(*) AS HUGEINT))) // nullif(2 * (CAST(count(*) AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS at_risk_pct,
       CAST(CAST(sign(sum(CAST(dti * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(dti * 100 AS HUGEINT))) * 100 + (100 * count(dti))) // nullif(2 * (100 * count(dti)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_dti
FROM rows_ GROUP BY band ORDER BY CAST(CASE WHEN band = 'Low (0–10)' THEN 1 WHEN band = 'Medium (10–20)' THEN 2 WHEN band = 'High (20–30)' THEN 3 WHEN band = 'Very High (30+)' THEN 4 ELSE 5 END AS INTEGER)
