WITH existing AS (
    SELECT * FROM loan_facts QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY line_no) = 1
),
fit AS (
    SELECT e.*, g.grade_key, upper(trim(e.purpose)) AS p, upper(trim(e.home_ownership)) AS o, upper(trim(e.loan_status)) AS s,
           CAST(strftime(strptime('01-' || trim(e.issue_d), '%d-%b-%Y'), '%Y%m%d') AS BIGINT) AS date_key
    FROM (SELECT * FROM loan_export QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) = 1) e
    JOIN dim_grade g ON g.sub_grade = upper(trim(e.sub_grade))
    WHERE e.loan_id NOT IN (SELECT loan_id FROM loan_facts WHERE loan_id IS NOT NULL)
      AND regexp_full_match(lower(trim(e.issue_d)), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}')
      AND trim(e.purpose) <> '' AND trim(e.home_ownership) <> '' AND trim(e.loan_status) <> ''
),
purposes AS (
    SELECT upper(purpose) AS p, purpose_key FROM dim_purpose UNION ALL
    SELECT p, row_number() OVER (ORDER BY p) + (SELECT max(k) FROM (SELECT purpose_key AS k FROM dim_purpose UNION ALL SELECT purpose_key FROM loan_facts))
    FROM (SELECT DISTINCT p FROM fit WHERE p NOT IN (SELECT upper(purpose) FROM dim_purpose))
),
ownerships AS (
    SELECT upper(home_ownership) AS o, ownership_key FROM dim_ownership UNION ALL
    SELECT o, row_number() OVER (ORDER BY o) + (SELECT max(k) FROM (SELECT ownership_key AS k FROM dim_ownership UNION ALL SELECT ownership_key FROM loan_facts))
    FROM (SELECT DISTINCT o FROM fit WHERE o NOT IN (SELECT upper(home_ownership) FROM dim_ownership))
),
statuses AS (
    SELECT upper(loan_status) AS s, status_key FROM dim_status UNION ALL
    SELECT s, row_number() OVER (ORDER BY s) + (SELECT max(k) FROM (SELECT status_key AS k FROM dim_status UNION ALL SELECT status_key FROM loan_facts))
    FROM (SELECT DISTINCT s FROM fit WHERE s NOT IN (SELECT upper(loan_status) FROM dim_status))
)
SELECT loan_id, date_key, grade_key, purpose_key, ownership_key, status_key, 0 AS is_new FROM existing
UNION ALL
SELECT loan_id, date_key, grade_key, purpose_key, ownership_key, status_key, 1 FROM fit JOIN purposes USING (p) JOIN ownerships USING (o) JOIN statuses USING (s)
