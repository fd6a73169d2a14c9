sum(qtd_beneficiarios)::BIGINT
