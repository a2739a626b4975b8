WITH {bridge},
names AS (SELECT DISTINCT nom, prenom FROM representatives),
links AS (SELECT DISTINCT nom, prenom, code_postal FROM bridge),
matched AS (SELECT DISTINCT l.nom, l.prenom FROM links l JOIN contributions c ON c.author_zip_code = l.code_postal),
codes AS (SELECT nom, prenom, count(*) AS bridge_codes FROM links GROUP BY nom, prenom)
SELECT n.nom, n.prenom, CAST(coalesce(codes.bridge_codes, 0) AS BIGINT) AS bridge_codes
FROM names n
LEFT JOIN codes ON n.nom = codes.nom AND n.prenom = codes.prenom
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.nom = n.nom AND m.prenom = n.prenom)
