WITH {latest}, {bridge},
links AS (SELECT DISTINCT dep, circo, code_postal FROM bridge),
answers AS (SELECT id, author_zip_code, unnest(responses).formatted_value AS value FROM latest),
said AS (SELECT DISTINCT id, author_zip_code, unnest(regexp_extract_all(lower(value), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM answers),
nation AS (SELECT word, count(*) AS national_used FROM said GROUP BY word),
sizes AS (SELECT dep, circo, count(*) AS documents FROM latest JOIN links ON author_zip_code = code_postal GROUP BY ALL),
local AS (SELECT dep, circo, word, count(*) AS used FROM said JOIN links ON author_zip_code = code_postal GROUP BY ALL),
expected AS (SELECT l.*, n.national_used, n.national_used * s.documents / (SELECT count(*) FROM latest) AS expected
             FROM local l JOIN nation n USING (word) JOIN sizes s ON s.dep = l.dep AND s.circo = l.circo),
scored AS (SELECT *, used * ln(used / expected) - (used - expected) AS score FROM expected WHERE used > expected)
SELECT dep, circo, CAST(row_number() OVER (PARTITION BY dep, circo ORDER BY score DESC, word) AS INT) AS rank, word, used, national_used, score
FROM scored QUALIFY rank <= 20
