-- Member rows of known insurers, with the insurer's attributes.
SELECT m.*, year(sk_data)::INTEGER AS ano, month(sk_data)::INTEGER AS mes,
       i.registro_ans, i.nome_fantasia, i.modalidade, i.uf AS uf_operadora,
       coalesce(i.nome_fantasia, i.razao_social) AS nome_operadora
FROM stored_members m JOIN stored_insurers i USING (sk_operadora)
