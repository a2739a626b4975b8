SELECT run_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT (reference, nom, prenom)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT (nom, prenom)) AS BIGINT) AS recipients,
       CAST(count(DISTINCT CASE WHEN prenom = '' THEN nom END) AS BIGINT) AS area_recipients,
       CAST(count(DISTINCT reference) AS BIGINT) AS "references",
       CAST(count(DISTINCT CASE WHEN reference NOT IN (SELECT reference FROM contributions) THEN reference END) AS BIGINT)
         AS dangling
FROM reading_ledger GROUP BY run_id
