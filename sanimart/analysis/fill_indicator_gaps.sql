WITH known AS (SELECT id_municipio, year, coverage::DOUBLE AS value FROM year_snapshot WHERE coverage IS NOT NULL),
wanted AS (SELECT id_municipio, year, count(*) AS admissions FROM classified GROUP BY ALL)
SELECT w.*,
       if(b.year < a.year, b.value + (a.value - b.value) * (w.year - b.year) / (a.year - b.year),
          coalesce(b.value, a.value)) AS coverage,
       CASE
           WHEN b.year = w.year THEN 'observed'
           WHEN b.year < a.year THEN 'interpolated'
           WHEN coalesce(b.year, a.year) IS NOT NULL THEN 'carried'
           ELSE 'none'
       END AS method
FROM wanted w
ASOF LEFT JOIN known b ON b.id_municipio = w.id_municipio AND w.year >= b.year
ASOF LEFT JOIN known a ON a.id_municipio = w.id_municipio AND w.year <= a.year
