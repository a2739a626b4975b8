WITH {eligible}
SELECT reference, theme, author_zip_code FROM eligible WHERE author_zip_code < '01' OR author_zip_code > '97'
