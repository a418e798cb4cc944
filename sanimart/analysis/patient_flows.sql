SELECT origin_id, destination_id, count(*) AS admissions,
       sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_id) AS origin_share,
       count(*) / sum(count(*)) OVER (PARTITION BY destination_id) AS destination_share,
       CASE
           WHEN origin_id = destination_id THEN 'municipality'
           WHEN same_state AND same_number THEN 'health_region'
           WHEN same_state THEN 'state'
           ELSE 'country'
       END AS reach
FROM journey
GROUP BY origin_id, destination_id, reach
