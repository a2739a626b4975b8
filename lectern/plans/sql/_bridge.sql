reps AS (SELECT code_dpt AS dep, code_circ AS circo, nom, prenom, sexe FROM representatives),
dist AS (SELECT right('00' || code_dpt, 2) AS dep,
                right('00' || code_dpt, 2) || right('000' || code_commune, 3) AS commune,
                right('00' || code_circ_legislative, 2) AS circo
         FROM district_communes),
post AS (SELECT CASE WHEN code_postal BETWEEN '13001' AND '13016' THEN '13055'
                     WHEN code_postal BETWEEN '69001' AND '69009' THEN '69123'
                     WHEN starts_with(code_postal, '75') THEN '75056'
                     ELSE code_commune_insee END AS code_commune,
                code_postal
         FROM postal_communes),
bridge AS (SELECT r.dep, r.circo, r.nom, r.prenom, r.sexe, post.code_commune, post.code_postal
           FROM reps r
           JOIN dist ON r.dep = dist.dep AND r.circo = dist.circo
           JOIN post ON post.code_commune = regexp_replace(regexp_replace(dist.commune, '^Z[ZNPX]', '98'), '^Z[ABCDMS]', '97'))
