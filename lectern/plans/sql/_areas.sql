deps AS (SELECT CASE WHEN i < 96 THEN lpad(CAST(i AS VARCHAR), 2, '0') ELSE CAST(875 + i AS VARCHAR) END AS area
         FROM range(1, 100) t(i)),
areas AS (SELECT area, 'department' AS kind FROM deps
          UNION ALL
          SELECT DISTINCT code_postal AS area, 'postal_code' AS kind FROM postal_communes
          WHERE code_postal IS NOT NULL AND code_postal NOT IN (SELECT area FROM deps))
