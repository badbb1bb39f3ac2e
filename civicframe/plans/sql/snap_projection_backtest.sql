-- A least-squares line through each district's earlier Septembers, continued to the year in question.
WITH t AS (SELECT DISTINCT TRY_CAST(substr(month, 1, 10) AS DATE) AS month, boro, cd,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_recipients,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_households,
             fetched_at
      FROM snap),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY month, cd ORDER BY fetched_at DESC,
             bc_snap_recipients DESC NULLS FIRST, boro DESC NULLS FIRST) = 1),
s AS (SELECT cd, year(month) AS y, bc_snap_recipients AS n FROM f WHERE month(month) = 9 AND bc_snap_recipients > 0),
p AS (SELECT a.cd, a.y, a.n, greatest(round(round(regr_intercept(b.n, b.y) + regr_slope(b.n, b.y) * a.y, 6)), 0.0) AS projected
      FROM s a JOIN s b ON a.cd = b.cd AND b.y < a.y GROUP BY a.cd, a.y, a.n HAVING count(*) >= 2)
SELECT cd, CAST(y AS VARCHAR) AS Yr, n AS recipients, projected, 100 * (projected - n) / n AS error_pct FROM p
