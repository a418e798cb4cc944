SELECT ideal_mean_cost, 'A economia projetada é baseada na média ideal de: ' || ideal_mean_cost AS message
FROM (
    SELECT (sign(cents) * ((2 * abs(cents) + pairs) // (2 * pairs)) * 0.01)::DECIMAL(12, 2) AS ideal_mean_cost
    FROM (
        SELECT (sum(vl_total_internacao) * 100)::HUGEINT AS cents, count(*) AS pairs
        FROM fato_internacoes JOIN fato_indicadores_sociais USING (id_municipio)
        WHERE nu_perc_esgoto_tratado > 90
    )
)
