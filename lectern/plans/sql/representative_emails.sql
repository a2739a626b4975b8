SELECT replace(coalesce(nom, ''), ' ', '_') || ',' || replace(coalesce(prenom, ''), ' ', '_') AS slug, nom, prenom,
       lower(replace(strip_accents(replace(replace(prenom, 'œ', 'oe'), 'Œ', 'OE')), ' ', '') || '.' ||
             replace(strip_accents(replace(replace(nom, 'œ', 'oe'), 'Œ', 'OE')), ' ', '') ||
             '@assemblee-nationale.fr') AS email
FROM (SELECT DISTINCT nom, prenom FROM representatives)
