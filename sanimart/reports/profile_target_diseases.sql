SELECT code AS co_categoria, count(*) AS admissions, sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost,
       count(*) FILTER (died) AS deaths, count(*) / sum(count(*)) OVER () AS admission_share
FROM (SELECT *, left(upper(trim(co_categoria, ' ')), 3) AS code FROM classified)
WHERE code BETWEEN 'A00' AND 'B99'
GROUP BY code
