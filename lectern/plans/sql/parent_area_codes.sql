WITH {areas}
SELECT area, CASE WHEN area < '97' THEN substr(area, 1, 2) ELSE substr(area, 1, 3) END AS parent FROM areas
