WITH fact AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY line_no) AS rn_ FROM loan_facts
    ) WHERE rn_ = 1
),
detail AS (
    SELECT f.*, d.full_date AS issue_date, d.year AS issue_year, d.quarter_label AS issue_quarter,
           d.month_name AS issue_month, g.grade, g.sub_grade, g.grade_num, p.purpose, o.home_ownership,
           s.loan_status, s.is_risk, s.risk_label
    FROM fact f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_grade g ON f.grade_key = g.grade_key
    JOIN dim_purpose p ON f.purpose_key = p.purpose_key
    JOIN dim_ownership o ON f.ownership_key = o.ownership_key
    JOIN dim_status s ON f.status_key = s.status_key
),
ranked AS (
    SELECT *, CASE replace(replace(replace(dti_band, 'â€"', '–'), 'â€“', '–'), '-', '–')
        WHEN 'Low (0–10)' THEN 1 WHEN 'Medium (10–20)' THEN 2 WHEN 'High (20–30)' THEN 3 WHEN 'Very High (30+)' THEN 4 ELSE 5 END AS band
    FROM detail
),
limits AS (
    SELECT DISTINCT grade AS max_grade, grade_num AS g, b.* FROM dim_grade,
        (VALUES ('Low (0–10)', 1), ('Medium (10–20)', 2), ('High (20–30)', 3), ('Very High (30+)', 4)) b(max_dti_band, d)
)
SELECT max_grade, max_dti_band, count(*) FILTER (WHERE ok) AS accepted_loans,
       CAST((20000 * CAST(count(*) FILTER (WHERE ok AND is_risk = 1) AS HUGEINT) + count(*) FILTER (WHERE ok)) // nullif(2 * count(*) FILTER (WHERE ok), 0) AS DECIMAL(38, 0)) * 0.01 AS accepted_at_risk_pct,
       CAST(coalesce(sum(loan_amnt) FILTER (WHERE NOT ok AND is_risk = 1), 0) AS DECIMAL(38, 2)) AS avoided_at_risk_value,
       CAST(coalesce(sum(total_rec_int) FILTER (WHERE NOT ok), 0) AS DECIMAL(38, 2)) AS forgone_interest
FROM (SELECT l.*, r.*, grade_num <= g AND band <= d AS ok FROM limits l CROSS JOIN ranked r)
GROUP BY max_grade, g, max_dti_band, d ORDER BY g, d
