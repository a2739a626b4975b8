SELECT right('00' || code_dpt, 2) AS dep, nom_dpt,
       right('00' || code_dpt, 2) || right('000' || code_commune, 3) AS commune, nom_commune,
       right('00' || code_circ_legislative, 2) AS circo, code_canton, nom_canton
FROM district_communes
