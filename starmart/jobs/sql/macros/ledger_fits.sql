{{in_calendar(sk_data)}} AND {{fits(cd_conta_contabil, 30)}} AND {{fits(descricao_conta, 300)}}
AND {{storable(vl_saldo_inicial)}} AND {{storable(vl_saldo_final)}}
