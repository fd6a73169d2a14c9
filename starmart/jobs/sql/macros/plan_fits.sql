{{fits(registro_ans, 10)}} AND {{fits(cd_produto, 30)}} AND {{fits(nome_plano, 300)}}
AND {{fits(segmentacao, 100)}} AND {{fits(tipo_contratacao, 80)}} AND {{fits(abrangencia, 80)}}
AND {{fits(coparticipacao, 5)}} AND {{fits(situacao_produto, 60)}}
