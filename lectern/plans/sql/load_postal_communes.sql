SELECT CASE WHEN code_postal BETWEEN '13001' AND '13016' THEN '13055'
            WHEN code_postal BETWEEN '69001' AND '69009' THEN '69123'
            WHEN starts_with(code_postal, '75') THEN '75056'
            ELSE code_commune_insee END AS code_commune,
       code_postal, nom_de_la_commune, ligne_5,
       CAST(geometry.coordinates[1] AS DOUBLE) AS lon, CAST(geometry.coordinates[2] AS DOUBLE) AS lat
FROM postal_communes
