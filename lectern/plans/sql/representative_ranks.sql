WITH {bridge},
m AS (SELECT DISTINCT b.dep, b.circo, c.author_id, c.id
      FROM contributions c JOIN (SELECT DISTINCT dep, circo, code_postal FROM bridge) b
      ON c.author_zip_code = b.code_postal),
p AS (SELECT dep, circo, count(DISTINCT author_id) AS authors, count(DISTINCT id) AS contribs FROM m GROUP BY dep, circo),
r AS (SELECT dep, circo, rank() OVER (ORDER BY authors DESC) AS rank_fr,
             rank() OVER (PARTITION BY dep ORDER BY authors DESC) AS rank_dep, authors, contribs FROM p)
SELECT x.code_dpt AS dep, x.code_circ AS circo, x.nom, x.prenom,
       CAST(r.rank_fr AS BIGINT) AS rank_fr, CAST(r.rank_dep AS BIGINT) AS rank_dep,
       CAST(r.authors AS BIGINT) AS authors, CAST(r.contribs AS BIGINT) AS contribs
FROM representatives x LEFT JOIN r ON x.code_dpt = r.dep AND x.code_circ = r.circo
