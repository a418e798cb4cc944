SELECT id_linha, t.id_municipio,
       coalesce(t.matched_on, if(raw.co_municipio IS NULL, 'missing', 'unmatched')) AS matched_on,
       upper(t.sg_uf) = upper(trim(m.sg_uf, ' ')) AS state_agrees
FROM typed_line t
JOIN trimmed_line raw USING (id_linha)
LEFT JOIN dim_municipio m ON m.id_municipio = t.id_municipio
