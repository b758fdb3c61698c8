WITH e AS (
    SELECT trim(purpose) AS purpose, trim(home_ownership) AS home_ownership, trim(loan_status) AS loan_status,
           trim(sub_grade) AS sub_grade, trim(grade) AS grade, trim(issue_d) AS issue_d,
           CAST(try_strptime('01-' || trim(issue_d), '%d-%b-%Y') AS DATE) AS month
    FROM loan_export
),
f AS (
    SELECT 'unknown_purpose' AS check_name, purpose AS value FROM e
    WHERE purpose IS NULL OR lower(purpose) NOT IN (SELECT lower(trim(purpose)) FROM dim_purpose)
    UNION ALL
    SELECT 'unknown_ownership', home_ownership FROM e
    WHERE home_ownership IS NULL OR lower(home_ownership) NOT IN (SELECT lower(trim(home_ownership)) FROM dim_ownership)
    UNION ALL
    SELECT 'unknown_status', loan_status FROM e
    WHERE loan_status IS NULL OR lower(loan_status) NOT IN (SELECT lower(trim(loan_status)) FROM dim_status)
    UNION ALL
    SELECT 'unknown_sub_grade', sub_grade FROM e
    WHERE sub_grade IS NULL OR lower(sub_grade) NOT IN (SELECT lower(trim(sub_grade)) FROM dim_grade)
    UNION ALL
    SELECT 'grade_mismatch', grade || '/' || sub_grade FROM e
    WHERE lower(sub_grade) IN (SELECT lower(trim(sub_grade)) FROM dim_grade) AND upper(grade) <> upper(substr(sub_grade, 1, 1))
    UNION ALL
    SELECT 'unknown_issue_month', issue_d FROM e
    WHERE month IS NULL OR month NOT IN (SELECT full_date FROM dim_date)
)
SELECT check_name, value, count(*) AS row_count FROM f GROUP BY check_name, value
