WITH given AS (SELECT DISTINCT ref, question, annotateur, tag FROM annotations WHERE annotateur IS NOT NULL AND tag IS NOT NULL),
sets AS (SELECT ref, question, annotateur, string_agg(tag, chr(31) ORDER BY tag) AS tags FROM given GROUP BY ALL),
people AS (SELECT ref, question, count(*) AS annotators, count(DISTINCT tags) = 1 AS agree FROM sets GROUP BY ALL),
tags AS (SELECT ref, question, tag, count(*) AS n FROM given GROUP BY ALL),
most AS (SELECT ref, question, count(*) AS tags, max(n) AS n FROM tags GROUP BY ALL)
SELECT p.ref, p.question, p.annotators, m.tags, p.agree, m.n / p.annotators AS top_share
FROM people p JOIN most m ON p.ref = m.ref AND p.question = m.question
WHERE p.annotators >= 2
