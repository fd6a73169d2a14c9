{{fits(registro_ans, 10)}} AND {{fits(nome_fantasia, 200)}} AND {{fits(razao_social, 200)}}
AND {{fits(modalidade, 100)}} AND {{fits(uf, 2)}} AND {{fits(municipio, 120)}}
AND {{fits(cnpj, 18)}}
