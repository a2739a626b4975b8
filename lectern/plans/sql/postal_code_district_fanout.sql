WITH {bridge},
pc AS (SELECT code_postal, count(DISTINCT (dep, circo)) AS districts, count(DISTINCT (nom, prenom)) AS representatives,
              count(*) AS bridge_rows FROM bridge GROUP BY code_postal),
cc AS (SELECT author_zip_code AS code_postal, count(DISTINCT id) AS contribs FROM contributions GROUP BY 1)
SELECT pc.code_postal, CAST(districts AS BIGINT) AS districts, CAST(representatives AS BIGINT) AS representatives,
       CAST(bridge_rows AS BIGINT) AS bridge_rows, CAST(coalesce(cc.contribs, 0) AS BIGINT) AS contribs
FROM pc LEFT JOIN cc ON pc.code_postal = cc.code_postal
