WITH {areas},
keys AS (SELECT replace(coalesce(nom, ''), ' ', '_') || ',' || replace(coalesce(prenom, ''), ' ', '_') AS key
         FROM (SELECT DISTINCT nom, prenom FROM representatives)
         UNION ALL SELECT area FROM areas)
SELECT key,
       CASE WHEN contains(key, ',') THEN 'representative' WHEN length(key) = 5 THEN 'postal_code' ELSE 'department' END AS kind,
       CASE WHEN contains(key, ',') THEN string_split(replace(key, '_', ' '), ',')[1] END AS nom,
       CASE WHEN contains(key, ',') THEN string_split(replace(key, '_', ' '), ',')[2] END AS prenom
FROM keys
