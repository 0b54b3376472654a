WITH numbered AS (
    SELECT row_number() OVER (ORDER BY ledger_no) AS ordinal, ledger_no, mgtno, trdstatenm
    FROM permits
)
SELECT 'old' AS slice_name, * FROM numbered WHERE ordinal <= 20000
UNION ALL
SELECT 'latest', * FROM numbered
WHERE ordinal - (SELECT greatest(1, count(*) - 20000) FROM permits) BETWEEN 0 AND 4999
