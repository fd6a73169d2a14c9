{{in_calendar(sk_data)}} AND {{fits(uf, 2)}} AND {{fits(municipio, 120)}}
AND {{fits(faixa_etaria, 30)}} AND {{fits(sexo, 1)}} AND {{fits(tipo_contratacao, 80)}}
