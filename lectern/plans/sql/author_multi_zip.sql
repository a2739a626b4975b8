SELECT author_id, list_sort(list(DISTINCT author_zip_code) FILTER (WHERE author_zip_code IS NOT NULL)) AS zips,
       CAST(count(DISTINCT id) AS BIGINT) AS contribs
FROM contributions WHERE author_id IS NOT NULL
GROUP BY author_id
HAVING count(DISTINCT author_zip_code) >= 2
