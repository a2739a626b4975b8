WITH {latest}
SELECT id, reference, title, created_at, published_at, updated_at, trashed, trashed_status, author_id, author_type,
       author_zip_code, responses
FROM latest
