WITH {areas}, {held}
SELECT nom, prenom, theme, held, deficit FROM deficits
