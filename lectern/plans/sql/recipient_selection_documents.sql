WITH {documents}
SELECT l.nom, l.prenom, l.reference, substr(l.reference, 1, 1) AS theme,
       CASE substr(l.reference, 1, 1) WHEN '1' THEN 'Démocratie et citoyenneté' WHEN '2' THEN 'Transition écologique'
            WHEN '3' THEN 'Fiscalité et dépenses publiques'
            WHEN '4' THEN 'Organisation de l''État et des services publics' END AS theme_label,
       d.id, d.title, d.author_zip_code, substr(d.published_at, 1, 10) AS published_day
FROM (SELECT DISTINCT nom, prenom, reference FROM reading_ledger) l JOIN docs d ON d.reference = l.reference
