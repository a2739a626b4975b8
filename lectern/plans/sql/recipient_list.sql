SELECT replace(coalesce(nom, ''), ' ', '_') || ',' || replace(coalesce(prenom, ''), ' ', '_') AS slug, nom, prenom,
       CAST(row_number() OVER (ORDER BY encode(nom), encode(prenom)) AS INTEGER) AS position
FROM (SELECT DISTINCT nom, prenom FROM representatives)
