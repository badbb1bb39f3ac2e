-- Missing, distinct and most frequent values of each text column; repeated rows count once.
WITH d AS (SELECT DISTINCT * FROM companies),
v AS (
    SELECT 'name' AS column_name, name AS value FROM d
    UNION ALL SELECT 'industry', industry FROM d
    UNION ALL SELECT 'city', city FROM d
    UNION ALL SELECT 'state', state FROM d
),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS place FROM c),
a AS (
    SELECT column_name, count(*) AS n_distinct,
           list({'value': value, 'n': n} ORDER BY place) FILTER (WHERE place <= 6) AS top,
           sum(n) FILTER (WHERE place > 6) AS n_other
    FROM r GROUP BY column_name
),
m AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing FROM v GROUP BY column_name)
SELECT column_name, n_missing, coalesce(n_distinct, 0) AS n_distinct, coalesce(top, []) AS top, coalesce(n_other, 0) AS n_other
FROM m LEFT JOIN a USING (column_name)
