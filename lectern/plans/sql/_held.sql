held AS (SELECT DISTINCT l.nom, l.prenom, l.reference, substr(l.reference, 1, 1) AS theme
         FROM reading_ledger l WHERE l.reference IN (SELECT reference FROM contributions)),
recips AS (SELECT DISTINCT nom, prenom FROM representatives
           UNION ALL SELECT area AS nom, '' AS prenom FROM areas),
deficits AS (SELECT r.nom, r.prenom, t.theme, CAST(count(h.reference) AS BIGINT) AS held,
                    CAST(25 - count(h.reference) AS BIGINT) AS deficit
             FROM recips r CROSS JOIN (SELECT unnest(['1', '2', '3', '4']) AS theme) t
             LEFT JOIN held h ON h.nom = r.nom AND h.prenom = r.prenom AND h.theme = t.theme
             GROUP BY 1, 2, 3)
