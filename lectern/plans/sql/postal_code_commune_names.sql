SELECT code_postal, string_agg(nom, ', ' ORDER BY encode(nom)) AS communes
FROM (SELECT DISTINCT code_postal, nom_de_la_commune AS nom FROM postal_communes
      WHERE code_postal IS NOT NULL AND nom_de_la_commune IS NOT NULL)
GROUP BY code_postal
