WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
),
s AS (SELECT DISTINCT upper(trim(sub_grade)) AS sub_grade FROM lines WHERE regexp_full_match(upper(trim(sub_grade)), '[A-G][1-5]'))
SELECT CAST(row_number() OVER (ORDER BY sub_grade) AS BIGINT) AS grade_key, sub_grade, substr(sub_grade, 1, 1) AS grade,
       CAST(ascii(substr(sub_grade, 1, 1)) - 64 AS SMALLINT) AS grade_num
FROM s
