sized AS (SELECT c.*, CAST(length(CAST(to_json(c) AS VARCHAR)) AS BIGINT) AS size FROM contributions c),
eligible AS (SELECT reference, substr(reference, 1, 1) AS theme, size, author_zip_code FROM (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY updated_at DESC NULLS LAST, len(responses) DESC,
        reference DESC NULLS LAST, id DESC NULLS LAST, published_at DESC NULLS LAST, title DESC NULLS LAST,
        author_zip_code DESC NULLS LAST) AS _rn
    FROM sized WHERE substr(reference, 1, 1) IN ('1', '2', '3', '4') AND size < 50000) WHERE _rn = 1)
