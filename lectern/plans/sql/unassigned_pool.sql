WITH {eligible}
SELECT theme, reference FROM eligible WHERE reference NOT IN (SELECT reference FROM reading_ledger)
