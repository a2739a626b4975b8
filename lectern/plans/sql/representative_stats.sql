WITH {bridge},
names AS (SELECT DISTINCT nom, prenom FROM representatives),
j AS (SELECT b.nom, b.prenom, c.author_id FROM bridge b JOIN contributions c ON c.author_zip_code = b.code_postal),
s AS (SELECT nom, prenom, count(DISTINCT author_id) AS authors, count(*) AS joined_rows FROM j GROUP BY nom, prenom)
SELECT n.nom, n.prenom, CAST(coalesce(s.authors, 0) AS BIGINT) AS authors,
       CAST(coalesce(s.joined_rows, 0) AS BIGINT) AS joined_rows
FROM names n LEFT JOIN s ON n.nom = s.nom AND n.prenom = s.prenom
