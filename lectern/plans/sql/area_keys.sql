WITH {areas}
SELECT area, kind FROM areas
