WITH {latest},
w AS (SELECT id, reference, published_at,
             CAST(coalesce(list_sum(list_transform(
                 list_filter(responses, lambda r: r.formatted_value IS NOT NULL AND r.formatted_value <> ''),
                 lambda r: 10 + len(regexp_extract_all(r.formatted_value, '[A-Za-z01]+')))), 0) AS BIGINT) AS words
      FROM latest)
SELECT id, reference, words, CAST(words // 150 AS BIGINT) AS minutes,
       CASE WHEN words > 150 THEN CAST(words // 150 AS VARCHAR) ELSE 'moins de 1' END AS label,
       substr(published_at, 1, 10) AS published_day
FROM w
