SELECT co_uf, window_start, window_start + 28 AS window_end, count(*) AS cases,
       count(*) FILTER (died) AS deaths, count(DISTINCT id_municipio) AS municipalities
FROM (
    SELECT co_uf, id_municipio, died, dt_internacao - unnest(range(28))::INTEGER AS window_start
    FROM classified JOIN dim_municipio USING (id_municipio)
    WHERE notifiable
)
WHERE isodow(window_start) = 1
GROUP BY co_uf, window_start
