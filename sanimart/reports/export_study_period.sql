SELECT id_internacao, left(upper(trim(co_categoria, ' ')), 3) AS icd_code, co_ibge_7 AS municipality_code,
       ds_municipio AS municipality, sg_uf AS state, dt_internacao AS admitted_on, nu_idade_anos AS age,
       ds_sexo AS sex, vl_total_internacao AS total_cost, nu_dias_permanencia AS stay_days,
       fl_obito AS died, co_aih AS aih
FROM classified
LEFT JOIN dim_municipio USING (id_municipio)
LEFT JOIN dim_paciente USING (id_paciente)
WHERE year BETWEEN 2021 AND 2025 AND icd_code BETWEEN 'A00' AND 'B99'
