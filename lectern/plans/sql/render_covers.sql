WITH {areas},
slugs AS (SELECT DISTINCT replace(coalesce(nom, ''), ' ', '_') || ',' || replace(coalesce(prenom, ''), ' ', '_') AS slug,
                 nom, prenom FROM representatives),
firsts AS (SELECT nom, prenom, sexe, row_number() OVER (PARTITION BY nom, prenom ORDER BY code_dpt, code_circ) AS rn
           FROM representatives),
names AS (SELECT code_postal, string_agg(nom, ', ' ORDER BY encode(nom)) AS communes
          FROM (SELECT DISTINCT code_postal, nom_de_la_commune AS nom FROM postal_communes
                WHERE code_postal IS NOT NULL AND nom_de_la_commune IS NOT NULL) GROUP BY code_postal),
labels AS (SELECT a.area, CASE WHEN a.area < 'Z' THEN d.nom || ' (' || a.area || ')' ELSE d.nom END AS display
           FROM areas a LEFT JOIN departments d ON d.code_insee = CASE WHEN a.area = '20' THEN '2A' ELSE a.area END)
SELECT s.slug AS recipient, 'representative' AS kind,
       CASE WHEN f.sexe IS NULL THEN NULL WHEN f.sexe = 'M' THEN 'male' ELSE 'female' END AS form,
       s.prenom || ' ' || s.nom AS name, CAST(NULL AS VARCHAR) AS communes
FROM slugs s LEFT JOIN firsts f ON f.nom = s.nom AND f.prenom = s.prenom AND f.rn = 1
UNION ALL
SELECT a.area, CASE WHEN length(a.area) = 5 THEN 'postal_code' ELSE 'department' END, NULL,
       CASE WHEN length(a.area) = 5 THEN a.area ELSE l.display END,
       CASE WHEN length(a.area) = 5 THEN n.communes END
FROM areas a LEFT JOIN names n ON n.code_postal = a.area LEFT JOIN labels l ON l.area = a.area
