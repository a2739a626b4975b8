WITH v AS (SELECT DISTINCT unnest(list_transform(responses, lambda r: r.formatted_value)) AS formatted_value FROM contributions),
s1 AS (SELECT formatted_value,
              regexp_replace(translate(formatted_value, '’‘“”^', '''''"" '), '[^\x{20}-\x{ff}]', '', 'g') AS t
       FROM v WHERE formatted_value IS NOT NULL),
s2 AS (SELECT formatted_value,
              regexp_replace(
                replace(replace(
                  regexp_replace(replace(replace(replace(t, '&amp;', ' \& '), '&gt;', ' > '), '&lt;', ' < '),
                                 '([&%$#_{}~^\\])', '\\\1', 'g'),
                  '«', ' \og '), '»', ' \fg '),
                ' +([.,])', '\1', 'g') AS t
       FROM s1)
SELECT formatted_value,
       CASE WHEN length(t) > 1 THEN
         (CASE WHEN substr(t, 1, 1) = 'ß' THEN 'SS' ELSE upper(substr(t, 1, 1)) END) || substr(t, 2)
       ELSE t END AS cleaned
FROM s2
