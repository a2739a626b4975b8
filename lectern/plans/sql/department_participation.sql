WITH {bridge},
m AS (SELECT b.dep, b.circo, c.author_id, c.id
      FROM contributions c JOIN (SELECT DISTINCT dep, circo, code_postal FROM bridge) b
      ON c.author_zip_code = b.code_postal)
SELECT dep, CAST(count(DISTINCT author_id) AS BIGINT) AS authors, CAST(count(DISTINCT id) AS BIGINT) AS contribs,
       CAST(count(DISTINCT circo) AS BIGINT) AS districts
FROM m GROUP BY dep
