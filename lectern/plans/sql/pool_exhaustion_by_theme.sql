WITH {eligible}, {areas}, {held},
f AS (SELECT e.*, e.reference IN (SELECT reference FROM reading_ledger) AS held_any FROM eligible e),
per AS (SELECT theme, count(*) AS eligible, sum(CASE WHEN held_any THEN 1 ELSE 0 END) AS held_any,
               sum(CASE WHEN NOT held_any THEN 1 ELSE 0 END) AS free,
               sum(CASE WHEN NOT held_any AND (author_zip_code < '01' OR author_zip_code > '97') THEN 1 ELSE 0 END)
                 AS free_outside_mainland
        FROM f GROUP BY theme),
dem AS (SELECT d.theme, sum(greatest(d.deficit, 0)) AS demand
        FROM deficits d JOIN (SELECT DISTINCT nom, prenom FROM representatives) r
        ON d.nom = r.nom AND d.prenom = r.prenom GROUP BY d.theme)
SELECT t.theme, CAST(coalesce(per.eligible, 0) AS BIGINT) AS eligible, CAST(coalesce(per.held_any, 0) AS BIGINT) AS held_any,
       CAST(coalesce(per.free, 0) AS BIGINT) AS free,
       CAST(coalesce(per.free_outside_mainland, 0) AS BIGINT) AS free_outside_mainland,
       CAST(coalesce(dem.demand, 0) AS BIGINT) AS demand
FROM (SELECT unnest(['1', '2', '3', '4']) AS theme) t
LEFT JOIN per ON per.theme = t.theme LEFT JOIN dem ON dem.theme = t.theme
