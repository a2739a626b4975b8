WITH {areas}, {held}
SELECT nom, prenom, CAST(sum(CASE WHEN held = 25 THEN 1 ELSE 0 END) AS INTEGER) AS full_themes,
       sum(CASE WHEN held = 25 THEN 1 ELSE 0 END) = 4 AS complete, bool_or(held > 25) AS over
FROM deficits GROUP BY nom, prenom
