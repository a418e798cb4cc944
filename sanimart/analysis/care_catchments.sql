WITH RECURSIVE place AS (
    SELECT id_municipio, count(destination_id) AS treated
    FROM dim_municipio LEFT JOIN journey ON destination_id = id_municipio
    GROUP BY id_municipio
),
main AS (
    SELECT origin_id, destination_id FROM journey WHERE origin_id <> destination_id
    GROUP BY origin_id, destination_id
    QUALIFY row_number() OVER (PARTITION BY origin_id ORDER BY count(*) DESC, destination_id) = 1
),
forest AS (
    SELECT p.*, if(d.treated > p.treated, d.id_municipio, NULL) AS parent_id
    FROM place p LEFT JOIN main ON origin_id = p.id_municipio LEFT JOIN place d ON d.id_municipio = destination_id
),
descent AS (
    SELECT *, id_municipio AS hub_id, 0 AS depth FROM forest WHERE parent_id IS NULL
    UNION ALL
    SELECT f.*, hub_id, depth + 1 FROM forest f JOIN descent ON f.parent_id = descent.id_municipio
)
SELECT *, count(*) OVER (PARTITION BY hub_id) AS catchment_size FROM descent
