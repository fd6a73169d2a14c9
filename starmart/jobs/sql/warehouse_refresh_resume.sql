SELECT *, true AS key_kept FROM {{refreshed_insurer_totals}}
