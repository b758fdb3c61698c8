WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
),
m AS (SELECT DISTINCT CAST(try_strptime('01-' || trim(issue_d), '%d-%b-%Y') AS DATE) AS full_date FROM lines)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + 1 AS BIGINT) AS date_key, full_date,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter_num,
       year(full_date) || 'Q' || quarter(full_date) AS quarter_label, CAST(month(full_date) AS SMALLINT) AS month,
       strftime(full_date, '%b') AS month_name
FROM m WHERE full_date IS NOT NULL
