WITH {eligible}, {areas},
grid AS (SELECT a.area, t.theme, CASE WHEN a.area < '97' THEN substr(a.area, 1, 2) ELSE substr(a.area, 1, 3) END AS parent
         FROM areas a CROSS JOIN (SELECT unnest(['1', '2', '3', '4']) AS theme) t),
ap AS (SELECT g.area, g.theme, count(e.reference) AS n FROM grid g
       LEFT JOIN eligible e ON e.theme = g.theme AND starts_with(e.author_zip_code, g.area) GROUP BY 1, 2),
pp AS (SELECT p.parent, p.theme, count(e.reference) AS n FROM (SELECT DISTINCT parent, theme FROM grid) p
       LEFT JOIN eligible e ON e.theme = p.theme AND starts_with(e.author_zip_code, p.parent) GROUP BY 1, 2)
SELECT g.area, g.theme, g.parent, CAST(ap.n AS BIGINT) AS area_pool, CAST(pp.n AS BIGINT) AS parent_pool
FROM grid g JOIN ap ON ap.area = g.area AND ap.theme = g.theme JOIN pp ON pp.parent = g.parent AND pp.theme = g.theme
