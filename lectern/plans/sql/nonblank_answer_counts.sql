WITH {latest},
c AS (SELECT id, CAST(len(responses) AS INTEGER) AS questions,
             CAST(len(list_filter(responses, lambda r: r.formatted_value IS NOT NULL AND regexp_matches(r.formatted_value,
                 '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')))
                  AS INTEGER) AS answered
      FROM latest)
SELECT id, questions, answered, answered = 0 AS no_answer FROM c
