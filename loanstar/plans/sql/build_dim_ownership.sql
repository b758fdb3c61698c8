WITH lines AS (
    SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY batch_id, line_no) AS rn_ FROM loan_export
    ) WHERE rn_ = 1
),
sp AS (SELECT trim(home_ownership) AS label, count(*) AS n FROM lines WHERE home_ownership IS NOT NULL AND trim(home_ownership) <> '' GROUP BY trim(home_ownership)),
best AS (SELECT lower(label) AS folded, arg_min(label, (-n, label)) AS label FROM sp GROUP BY lower(label))
SELECT CAST(row_number() OVER (ORDER BY folded) AS BIGINT) AS ownership_key, label AS home_ownership FROM best
