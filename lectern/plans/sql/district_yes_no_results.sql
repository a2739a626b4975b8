WITH {latest}, {bridge},
answers AS (SELECT id, author_zip_code, substr(reference, 1, 1) AS theme, unnest(responses) AS r FROM latest),
said AS (SELECT id, author_zip_code, theme, r.question_title AS question_title,
                lower(regexp_replace(r.formatted_value, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g')) AS answer
         FROM answers WHERE r.question_title IS NOT NULL),
links AS (SELECT DISTINCT dep, circo, code_postal FROM bridge),
nation AS (SELECT theme, question_title, count(DISTINCT id) FILTER (answer = 'oui') AS yes, count(DISTINCT id) FILTER (answer = 'non') AS no
           FROM said GROUP BY ALL)
SELECT l.dep, l.circo, s.theme, s.question_title,
       count(DISTINCT s.id) FILTER (s.answer = 'oui') AS yes, count(DISTINCT s.id) FILTER (s.answer = 'non') AS no,
       any_value(n.yes) AS national_yes, any_value(n.no) AS national_no
FROM said s JOIN links l ON s.author_zip_code = l.code_postal
JOIN nation n ON n.theme = s.theme AND n.question_title = s.question_title
WHERE s.answer IN ('oui', 'non')
GROUP BY l.dep, l.circo, s.theme, s.question_title
