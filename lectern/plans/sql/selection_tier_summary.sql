WITH {documents}, {bridge}, {areas},
recips AS (SELECT DISTINCT nom, prenom FROM representatives UNION SELECT area, '' FROM areas),
grid AS (SELECT * FROM (SELECT DISTINCT run_id FROM reading_ledger), (SELECT unnest(['1', '2', '3', '4']) AS theme)),
silent AS (SELECT DISTINCT nom, prenom FROM representatives EXCEPT
           SELECT b.nom, b.prenom FROM bridge b JOIN contributions c ON c.author_zip_code = b.code_postal),
picks AS (SELECT l.nom, l.prenom, l.reference, substr(l.reference, 1, 1) AS theme, min(l.run_id) AS run_id, any_value(d.author_zip_code) AS zip
          FROM reading_ledger l JOIN docs d ON d.reference = l.reference GROUP BY 1, 2, 3),
tiered AS (SELECT *, CASE
              WHEN prenom = '' THEN CASE WHEN starts_with(zip, nom) THEN 'area' ELSE 'parent' END
              WHEN EXISTS (SELECT 1 FROM bridge b WHERE b.nom = p.nom AND b.prenom = p.prenom AND b.code_postal = p.zip) THEN 'local'
              WHEN (zip < '01' OR zip > '97') AND EXISTS (SELECT 1 FROM silent s WHERE s.nom = p.nom AND s.prenom = p.prenom) THEN 'abroad'
              ELSE 'national' END AS tier
           FROM picks p),
full_ones AS (SELECT g.run_id, g.theme, p.nom, p.prenom FROM grid g JOIN picks p ON p.theme = g.theme AND p.run_id <= g.run_id
              JOIN recips r ON r.nom = p.nom AND r.prenom = p.prenom
              GROUP BY ALL HAVING count(*) >= 25)
SELECT g.run_id, g.theme,
       count(*) FILTER (t.tier = 'local') AS local, count(*) FILTER (t.tier = 'abroad') AS abroad, count(*) FILTER (t.tier = 'national') AS national,
       count(*) FILTER (t.tier = 'area') AS area, count(*) FILTER (t.tier = 'parent') AS parent,
       (SELECT count(*) FROM recips) - (SELECT count(*) FROM full_ones f WHERE f.run_id = g.run_id AND f.theme = g.theme) AS incomplete
FROM grid g LEFT JOIN tiered t ON t.run_id = g.run_id AND t.theme = g.theme
GROUP BY g.run_id, g.theme
