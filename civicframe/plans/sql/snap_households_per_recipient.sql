-- Households per recipient and recipients per household of every district and September.
WITH t AS (SELECT DISTINCT TRY_CAST(substr(month, 1, 10) AS DATE) AS month, boro, cd,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_recipients,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_households,
             fetched_at
      FROM snap),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY month, cd ORDER BY fetched_at DESC,
             bc_snap_recipients DESC NULLS FIRST, boro DESC NULLS FIRST) = 1)
SELECT cd, CAST(year(month) AS VARCHAR) AS Yr, bc_snap_recipients, bc_snap_households,
       CASE WHEN bc_snap_recipients >= 0 AND bc_snap_households >= 0 THEN bc_snap_households / nullif(bc_snap_recipients, 0) END AS households_per_recipient,
       CASE WHEN bc_snap_recipients >= 0 AND bc_snap_households >= 0 THEN bc_snap_recipients / nullif(bc_snap_households, 0) END AS household_size,
       CASE WHEN bc_snap_recipients >= 60000 THEN 'Greater Than 60k' WHEN bc_snap_recipients >= 45000 THEN 'Between 45k-60k'
            WHEN bc_snap_recipients >= 30000 THEN 'Between 30k-45k' WHEN bc_snap_recipients >= 15000 THEN 'Between 15k-30k'
            WHEN bc_snap_recipients >= 0 THEN 'Less Than 15k' END AS SnapRecipientLevels
FROM f WHERE month(month) = 9
