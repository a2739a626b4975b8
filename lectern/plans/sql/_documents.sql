docs AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY updated_at DESC NULLS LAST, len(responses) DESC,
        reference DESC NULLS LAST, id DESC NULLS LAST, published_at DESC NULLS LAST, title DESC NULLS LAST,
        author_zip_code DESC NULLS LAST) AS _rn
    FROM contributions) WHERE _rn = 1)
