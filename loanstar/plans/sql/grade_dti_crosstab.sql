WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
rows_ AS (SELECT g.grade, g.grade_num, CASE WHEN replace(replace(replace(f.dti_band, 'â€"', '–'), 'â€“', '–'), '-', '–') IN ('Low (0–10)', 'Medium (10–20)', 'High (20–30)', 'Very High (30+)') THEN replace(replace(replace(f.dti_band, 'â€"', '–'), 'â€“', '–'), '-', '–') ELSE f.dti_band END AS band, s.is_risk
          FROM fact f JOIN dim_grade g ON f.grade_key = g.grade_key JOIN dim_status s ON f.status_key = s.status_key)
SELECT grade, CAST(CAST(sign(100 * CAST(count(*) FILTER (WHERE band = 'Low (0–10)' AND is_risk = 1) AS HUGEINT)) * ((2 * abs(100 * CAST(count(*) FILTER (WHERE band = 'Low (0–10)' AND is_risk = 1) AS HUGEINT)) * 10 + (CAST(count(*) FILTER (WHERE band = 'Low (0–10)') AS HUGEINT))) // nullif(2 * (CAST(count(*) FILTER (WHERE band = 'Low (0–10)') AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS Low_DTI, CAST(CAST(sign(100 * CAST(count(*) FILTER (WHERE band = 'Medium (10–20)' AND is_risk = 1) AS HUGEINT)) * ((2 * abs(100 * CAST(count(*) FILTER (WHERE band = 'Medium (10–20)' AND is_risk = 1) AS HUGEINT)) * 10 + (CAST(count(*) FILTER (WHERE band = 'Medium (10–20)') AS HUGEINT))) // nullif(2 * (CAST(count(*) FILTER (WHERE band = 'Medium (10–20)') AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS Medium_DTI, CAST(CAST(sign(100 * CAST(count(*) FILTER (WHERE band = 'High (20–30)' AND is_risk = 1) AS HUGEINT)) * ((2 * abs(100 * CAST(count(*) FILTER (WHERE band = 'High (20–30)' AND is_risk = 1) AS HUGEINT)) * 10 + (CAST(count(*) FILTER (WHERE band = 'High (20–30)') AS HUGEINT))) // nullif(2 * (CAST(count(*) FILTER (WHERE band = 'High (20–30)') AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS High_DTI, CAST(CAST(sign(100 * CAST(count(*) FILTER (WHERE band = 'Very High (30+)' AND is_risk = 1) AS HUGEINT)) * ((2 * abs(100 * CAST(count(*) FILTER (WHERE band = 'Very High (30+)' AND is_risk = 1) AS HUGEINT)) * 10 + (CAST(count(*) FILTER (WHERE band = 'Very High (30+)') AS HUGEINT))) // nullif(2 * (CAST(count(*) FILTER (WHERE band = 'Very High (30+)') AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS Very_High_DTI
FROM rows_ GROUP BY grade, grade_num ORDER BY grade_num
