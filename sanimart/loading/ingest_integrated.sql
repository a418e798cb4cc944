WITH usable AS (
    SELECT id_linha, ds_fonte, id_municipio, dt_internacao, co_categoria, nu_idade_anos, ds_sexo,
           vl_total_internacao, nu_dias_permanencia
    FROM typed_line
    WHERE id_municipio IS NOT NULL AND dt_internacao IS NOT NULL
      AND vl_total_internacao >= 0 AND nu_dias_permanencia >= 0
)
SELECT *, CASE WHEN ds_fonte = 'integrado' THEN
           min(id_linha) FILTER (ds_fonte = 'hospitalar') OVER (
               PARTITION BY id_municipio, dt_internacao, co_categoria, nu_idade_anos, ds_sexo,
                            vl_total_internacao
           )
       END AS same_as_line
FROM usable
