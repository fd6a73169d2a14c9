-- The ledger fact after its load. New rows have a null key.
WITH batch AS {{ledger_batch}}
FROM stored_ledger ANTI JOIN batch USING (trimestre_ref)
UNION ALL BY NAME
SELECT * REPLACE (
           vl_saldo_inicial::DECIMAL(18, 2) AS vl_saldo_inicial,
           vl_saldo_final::DECIMAL(18, 2) AS vl_saldo_final
       ),
       {{trial_load_time()}} AS dt_carga
FROM batch
