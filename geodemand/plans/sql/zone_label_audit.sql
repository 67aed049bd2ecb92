WITH pairs AS (
    SELECT identificacion AS district, nombre AS neighborhood,
           CAST(count(*) AS BIGINT) AS zone_count,
           list(objectid ORDER BY objectid) AS objectids
    FROM zones GROUP BY identificacion, nombre
),
spread AS (
    SELECT nombre, count(DISTINCT identificacion) AS name_districts
    FROM zones WHERE nombre IS NOT NULL GROUP BY nombre
)
SELECT p.district, p.neighborhood, p.zone_count, p.objectids,
       (p.district IS NULL OR p.neighborhood IS NULL) AS null_label,
       CAST(coalesce(s.name_districts, 0) AS BIGINT) AS name_districts
FROM pairs p LEFT JOIN spread s ON p.neighborhood = s.nombre
