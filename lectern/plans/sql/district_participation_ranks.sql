WITH {bridge},
m AS (SELECT DISTINCT b.dep, b.circo, c.author_id, c.id
      FROM contributions c JOIN (SELECT DISTINCT dep, circo, code_postal FROM bridge) b
      ON c.author_zip_code = b.code_postal),
p AS (SELECT dep, circo, count(DISTINCT author_id) AS authors, count(DISTINCT id) AS contribs FROM m GROUP BY dep, circo)
SELECT dep, circo,
       CAST(rank() OVER (ORDER BY authors DESC) AS BIGINT) AS rank_fr,
       CAST(rank() OVER (PARTITION BY dep ORDER BY authors DESC) AS BIGINT) AS rank_dep,
       CAST(authors AS BIGINT) AS authors, CAST(contribs AS BIGINT) AS contribs
FROM p
