-- Each borough's share of the city's recipients per month.
WITH t AS (SELECT DISTINCT TRY_CAST(substr(month, 1, 10) AS DATE) AS month, boro, cd,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_recipients,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_households,
             fetched_at
      FROM snap),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY month, cd ORDER BY fetched_at DESC,
             bc_snap_recipients DESC NULLS FIRST, boro DESC NULLS FIRST) = 1),
m AS (SELECT boro, month, CAST(sum(bc_snap_recipients) AS BIGINT) AS recipients FROM f GROUP BY boro, month),
c AS (SELECT *, CAST(sum(recipients) OVER (PARTITION BY month) AS BIGINT) AS city_total FROM m)
SELECT boro, month, recipients, city_total, round(CAST(recipients AS DOUBLE) * 1000 / nullif(city_total, 0)) / 10 + 0.0 AS percent FROM c
