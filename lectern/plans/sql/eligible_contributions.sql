WITH {eligible}
SELECT reference, theme, size, author_zip_code FROM eligible
