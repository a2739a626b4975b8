WITH {bridge},
m AS (SELECT b.dep, substr(c.reference, 1, 1) AS theme, c.author_id, c.id
      FROM contributions c JOIN (SELECT DISTINCT dep, code_postal FROM bridge) b
      ON c.author_zip_code = b.code_postal)
SELECT dep, theme, CAST(count(DISTINCT author_id) AS BIGINT) AS authors, CAST(count(DISTINCT id) AS BIGINT) AS contribs
FROM m GROUP BY dep, theme
