SELECT theme, tag, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ref) AS BIGINT) AS refs,
       CAST(count(DISTINCT CASE WHEN ref IN (SELECT reference FROM contributions) THEN ref END) AS BIGINT) AS matched_refs,
       CAST(count(DISTINCT annotateur) AS BIGINT) AS annotators, sum(poids) AS weight
FROM annotations GROUP BY theme, tag
