-- Ledger rows of known insurers, with the insurer's attributes.
SELECT l.*, year(sk_data)::INTEGER AS ano, quarter(sk_data)::INTEGER AS trimestre,
       i.registro_ans, i.nome_fantasia, i.modalidade, i.uf AS uf_operadora,
       coalesce(i.nome_fantasia, i.razao_social) AS nome_operadora
FROM stored_ledger l JOIN stored_insurers i USING (sk_operadora)
