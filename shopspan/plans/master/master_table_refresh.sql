WITH arrived AS (
    SELECT 'permit' AS origin, ledger_no AS row_no, true AS is_new FROM permits
    WHERE epoch_us(updatedt) >= epoch_us(TIMESTAMP '2026-04-01')
)
SELECT m.*, CASE WHEN is_new THEN 'inserted'
                 WHEN bool_or(is_new) OVER (PARTITION BY bas_id) THEN 'updated' ELSE 'kept' END AS outcome
FROM @master_table m LEFT JOIN arrived USING (origin, row_no)
