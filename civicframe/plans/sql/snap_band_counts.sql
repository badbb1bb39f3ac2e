-- Districts per recipient band for every September, empty bands included.
WITH t AS (SELECT DISTINCT TRY_CAST(substr(month, 1, 10) AS DATE) AS month, boro, cd,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_recipients,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_households,
             fetched_at
      FROM snap),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY month, cd ORDER BY fetched_at DESC,
             bc_snap_recipients DESC NULLS FIRST, boro DESC NULLS FIRST) = 1),
b AS (SELECT CAST(year(month) AS VARCHAR) AS Yr, CASE WHEN bc_snap_recipients >= 60000 THEN 5 WHEN bc_snap_recipients >= 45000 THEN 4 WHEN bc_snap_recipients >= 30000 THEN 3
                  WHEN bc_snap_recipients >= 15000 THEN 2 WHEN bc_snap_recipients >= 0 THEN 1 END AS band FROM f WHERE month(month) = 9),
y AS (SELECT DISTINCT Yr FROM b),
g AS (SELECT Yr, band FROM y, (SELECT unnest([1, 2, 3, 4, 5]) AS band))
SELECT g.Yr, CAST(g.band AS INTEGER) AS band, count(b.band) AS n_districts
FROM g LEFT JOIN b ON g.Yr = b.Yr AND g.band = b.band GROUP BY g.Yr, g.band
