WITH {areas}
SELECT a.area, d.nom, CASE WHEN a.area < 'Z' THEN d.nom || ' (' || a.area || ')' ELSE d.nom END AS display
FROM areas a LEFT JOIN departments d ON d.code_insee = CASE WHEN a.area = '20' THEN '2A' ELSE a.area END
WHERE a.kind = 'department'
