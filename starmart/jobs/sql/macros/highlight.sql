if(registro_ans = '084217', 'Coralume Litoral', $1)
