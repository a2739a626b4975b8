WITH {latest},
answers AS (SELECT id, author_id, unnest(responses).formatted_value AS value, generate_subscripts(responses, 1) AS answer FROM latest),
words AS (SELECT id, author_id, answer, regexp_extract_all(lower(value), '[\p{L}\p{M}\p{Nd}]+') AS words FROM answers WHERE value IS NOT NULL),
starts AS (SELECT *, unnest(range(1, len(words) - 18)) AS start FROM words WHERE len(words) >= 20),
passages AS (SELECT id, author_id, answer, start, array_to_string(words[start:start + 19], ' ') AS passage FROM starts),
shared AS (SELECT passage, count(DISTINCT author_id) AS authors FROM passages GROUP BY passage HAVING count(DISTINCT author_id) > 1),
hits AS (SELECT p.id, p.answer, p.start, s.authors FROM passages p JOIN shared s USING (passage)),
covered AS (SELECT id, count(*) AS copied FROM (SELECT DISTINCT id, answer, unnest(range(start, start + 20)) AS place FROM hits) GROUP BY id)
SELECT l.id, l.reference, (SELECT sum(len(w.words)) FROM words w WHERE w.id = l.id) AS words, c.copied, max(h.authors) AS authors
FROM latest l JOIN covered c ON c.id = l.id JOIN hits h ON h.id = l.id
GROUP BY l.id, l.reference, c.copied
