WITH {bridge},
pts AS (SELECT code_postal, CAST(geometry.coordinates[1] AS DOUBLE) AS lon,
               CAST(geometry.coordinates[2] AS DOUBLE) AS lat FROM postal_communes)
SELECT b.dep, b.circo, b.prenom, b.nom,
       replace(coalesce(b.nom, ''), ' ', '_') || ',' || replace(coalesce(b.prenom, ''), ' ', '_') AS url,
       round(avg(pts.lon), 6) AS longitude, round(avg(pts.lat), 6) AS latitude
FROM bridge b JOIN pts ON b.code_postal = pts.code_postal
GROUP BY 1, 2, 3, 4, 5
