WITH peak AS (
    SELECT id_municipio, co_uf, year(dt_referencia)::INTEGER AS peak_year,
           sum(vl_investimento)::DECIMAL(25, 2) AS investment
    FROM dim_investimento_infraestrutura JOIN dim_municipio USING (id_municipio)
    GROUP BY id_municipio, co_uf, peak_year
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY investment DESC, peak_year) = 1
),
cases AS (SELECT id_municipio, co_uf, year FROM classified JOIN dim_municipio USING (id_municipio) WHERE waterborne)
SELECT p.id_municipio, peak_year, investment,
       count(*) FILTER (c.id_municipio = p.id_municipio AND year < peak_year) AS cases_before,
       count(*) FILTER (c.id_municipio = p.id_municipio AND year > peak_year) AS cases_after,
       count(*) FILTER (c.id_municipio <> p.id_municipio AND year < peak_year) AS peers_before,
       count(*) FILTER (c.id_municipio <> p.id_municipio AND year > peak_year) AS peers_after,
       (cases_after / nullif(cases_before, 0)) / (nullif(peers_after, 0) / nullif(peers_before, 0))
           AS relative_change
FROM peak p
LEFT JOIN cases c ON c.co_uf = p.co_uf AND abs(year - peak_year) <= 2
WHERE investment > 0
  AND peak_year - 2 >= (SELECT min(year) FROM classified) AND peak_year + 2 <= (SELECT max(year) FROM classified)
GROUP BY p.id_municipio, peak_year, investment
