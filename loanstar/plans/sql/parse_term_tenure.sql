WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
),
c AS (SELECT loan_id, trim(term) AS term_label,
             CASE WHEN trim(emp_length) = '' OR lower(trim(emp_length)) = 'n/a' THEN NULL ELSE trim(emp_length) END AS emp_length
      FROM lines)
SELECT loan_id, CAST(nullif(regexp_extract(term_label, '^(\d+)', 1), '') AS SMALLINT) AS term_months, term_label,
       emp_length,
       CAST(CASE WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = '10+ years' THEN 10
                 ELSE TRY_CAST(nullif(regexp_extract(emp_length, '^(\d+) years?$', 1), '') AS INTEGER) END AS SMALLINT) AS emp_length_num
FROM c
