SELECT substr(reference, 1, 1) AS theme, substr(published_at, 1, 10) AS day,
       CAST(count(DISTINCT id) AS BIGINT) AS contribs, CAST(count(DISTINCT author_id) AS BIGINT) AS authors
FROM contributions GROUP BY 1, 2
