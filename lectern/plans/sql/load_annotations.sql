SELECT theme, ref, question, tag, CAST(annotateur AS INTEGER) AS annotateur, CAST(poids AS DOUBLE) AS poids
FROM annotations
