-- Each shape and year with its September recipient band.
WITH t AS (SELECT DISTINCT TRY_CAST(substr(month, 1, 10) AS DATE) AS month, boro, cd,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_recipients,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_households,
             fetched_at
      FROM snap),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY month, cd ORDER BY fetched_at DESC,
             bc_snap_recipients DESC NULLS FIRST, boro DESC NULLS FIRST) = 1),
dk AS (SELECT borough, cd_number, cd_name,
             CASE borough WHEN 'Bronx' THEN 'B' WHEN 'Brooklyn' THEN 'K' WHEN 'Manhattan' THEN 'M'
                          WHEN 'Queens' THEN 'Q' WHEN 'Staten Island' THEN 'S' END AS boroughcode,
             right('00' || cd_number, 2) AS cd_number2,
             (CASE borough WHEN 'Bronx' THEN 'B' WHEN 'Brooklyn' THEN 'K' WHEN 'Manhattan' THEN 'M'
                           WHEN 'Queens' THEN 'Q' WHEN 'Staten Island' THEN 'S' END) || right('00' || cd_number, 2) AS cd,
             TRY_CAST((CASE borough WHEN 'Manhattan' THEN '1' WHEN 'Bronx' THEN '2' WHEN 'Brooklyn' THEN '3'
                                    WHEN 'Queens' THEN '4' WHEN 'Staten Island' THEN '5' END)
                      || right('00' || cd_number, 2) AS INTEGER) AS boro_cd
      FROM districts),
e AS (SELECT f.month, f.boro, f.cd, f.bc_snap_recipients, d.borough, d.cd_name, d.cd_number, d.cd_number2,
             lpad(CAST(month(f.month) AS VARCHAR), 2, '0') AS Mth, CAST(year(f.month) AS VARCHAR) AS Yr,
             CAST(sum(f.bc_snap_recipients) OVER (PARTITION BY f.month, f.boro) AS BIGINT) AS totalbyboro,
             CAST(sum(f.bc_snap_recipients) OVER (PARTITION BY f.month) AS BIGINT) AS totaloverall,
             d.boro_cd
      FROM f LEFT JOIN dk d ON f.cd = d.cd
      WHERE month(f.month) = 9),
en AS (SELECT *, round(CAST(bc_snap_recipients AS DOUBLE) * 1000 / nullif(totalbyboro, 0)) / 10 + 0.0 AS percentofboro,
              round(CAST(bc_snap_recipients AS DOUBLE) * 1000 / nullif(totaloverall, 0)) / 10 + 0.0 AS percentofoverall,
              CASE WHEN bc_snap_recipients >= 60000 THEN 'Greater Than 60k'
                   WHEN bc_snap_recipients >= 45000 THEN 'Between 45k-60k'
                   WHEN bc_snap_recipients >= 30000 THEN 'Between 30k-45k'
                   WHEN bc_snap_recipients >= 15000 THEN 'Between 15k-30k'
                   WHEN bc_snap_recipients >= 0 THEN 'Less Than 15k' END AS SnapRecipientLevels
       FROM e),
ids AS (SELECT CASE WHEN regexp_full_match(regexp_replace(borough_cd_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(borough_cd_id, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS INTEGER) END AS borough_cd_id,
                   geometry, shape_area, shape_leng
        FROM boundaries)
SELECT i.borough_cd_id, i.geometry, en.cd, en.Yr, CASE WHEN en.bc_snap_recipients >= 60000 THEN 5 WHEN en.bc_snap_recipients >= 45000 THEN 4 WHEN en.bc_snap_recipients >= 30000 THEN 3
                  WHEN en.bc_snap_recipients >= 15000 THEN 2 WHEN en.bc_snap_recipients >= 0 THEN 1 END AS SnapRecipientLevels,
       CAST(en.bc_snap_recipients AS DOUBLE) AS bc_snap_recipients
FROM ids i JOIN en ON en.boro_cd = i.borough_cd_id
