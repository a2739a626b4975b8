WITH {bridge}
SELECT dep, circo, nom, prenom, sexe, code_commune, code_postal,
       lower(replace(strip_accents(replace(replace(prenom, 'œ', 'oe'), 'Œ', 'OE')), ' ', '') || '.' ||
             replace(strip_accents(replace(replace(nom, 'œ', 'oe'), 'Œ', 'OE')), ' ', '') ||
             '@assemblee-nationale.fr') AS email
FROM bridge
