WITH {bridge},
linked AS (SELECT DISTINCT code_postal FROM bridge),
known AS (SELECT DISTINCT code_postal FROM postal_communes WHERE code_postal IS NOT NULL),
classed AS (
  SELECT c.id, c.author_id,
    CASE WHEN c.author_zip_code IS NULL THEN 'null'
         WHEN NOT regexp_matches(c.author_zip_code, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN 'blank'
         WHEN NOT regexp_full_match(c.author_zip_code, '([0-9]{5}|2[AB][0-9]{3})') THEN 'malformed'
         WHEN c.author_zip_code IN (SELECT code_postal FROM linked) THEN 'linked'
         WHEN c.author_zip_code < '01' OR c.author_zip_code > '97' THEN 'outside_mainland'
         WHEN c.author_zip_code IN (SELECT code_postal FROM known) THEN 'unlinked'
         ELSE 'unknown' END AS zip_class
  FROM contributions c)
SELECT zip_class, CAST(count(DISTINCT id) AS BIGINT) AS contribs, CAST(count(DISTINCT author_id) AS BIGINT) AS authors,
       CAST(count(*) AS BIGINT) AS rows
FROM classed GROUP BY zip_class
