-- The member fact after its load. New rows have a null key.
WITH batch AS {{member_batch}}
FROM stored_members ANTI JOIN batch USING (sk_data)
UNION ALL BY NAME
SELECT *, {{trial_load_time()}} AS dt_carga FROM batch
