WITH {documents},
w AS (SELECT reference, CAST(coalesce(list_sum(list_transform(
                 list_filter(responses, lambda r: r.formatted_value IS NOT NULL AND r.formatted_value <> ''),
                 lambda r: 10 + len(regexp_extract_all(r.formatted_value, '[A-Za-z01]+')))), 0) AS BIGINT) AS words
      FROM docs)
SELECT l.nom, l.prenom, CAST(count(*) AS BIGINT) AS documents, CAST(sum(w.words // 150) AS BIGINT) AS minutes,
       CAST(sum(w.words // 150) // 60 AS BIGINT) AS hours
FROM (SELECT DISTINCT nom, prenom, reference FROM reading_ledger) l JOIN w ON w.reference = l.reference
GROUP BY l.nom, l.prenom
