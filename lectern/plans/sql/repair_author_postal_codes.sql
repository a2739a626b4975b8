WITH {latest},
known AS (SELECT DISTINCT code_postal FROM postal_communes WHERE code_postal IS NOT NULL),
declared AS (SELECT author_id, min(author_zip_code) AS code FROM latest WHERE author_zip_code IN (SELECT code_postal FROM known)
             GROUP BY author_id HAVING count(DISTINCT author_zip_code) = 1),
broken AS (SELECT id, author_id, author_zip_code, translate(regexp_replace(author_zip_code, '[\s\x{b}\x{85}\p{Z}]', '', 'g'), 'Oo', '00') AS plain
           FROM latest WHERE author_zip_code IS NULL OR NOT regexp_full_match(author_zip_code, '([0-9]{5}|2[AB][0-9]{3})'))
SELECT b.id, b.author_zip_code, coalesce(k.code_postal, d.code) AS repaired,
       CASE WHEN k.code_postal IS NOT NULL THEN 'spelling' WHEN d.code IS NOT NULL THEN 'author' END AS rule
FROM broken b
LEFT JOIN known k ON k.code_postal = CASE WHEN length(b.plain) = 4 THEN '0' || b.plain ELSE b.plain END
LEFT JOIN declared d ON d.author_id = b.author_id
