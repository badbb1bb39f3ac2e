-- The longest unbroken run of months in which recipients rose; of equally long ones the latest.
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
m AS (SELECT cd, month, bc_snap_recipients AS n FROM f WHERE bc_snap_recipients IS NOT NULL),
r AS (SELECT a.*, b.n AS n_before FROM m a JOIN m b ON a.cd = b.cd AND b.month = a.month - INTERVAL 1 MONTH AND b.n < a.n),
g AS (SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY cd ORDER BY month) AS INTEGER)) AS run FROM r),
s AS (SELECT cd, count(*) AS n_months, min(month) AS first_month, max(month) AS last_month,
             arg_max(n, month) - arg_min(n_before, month) AS gain FROM g GROUP BY cd, run
      QUALIFY row_number() OVER (PARTITION BY cd ORDER BY count(*) DESC, max(month) DESC) = 1)
SELECT c.cd, dk.cd_name, CAST(coalesce(n_months, 0) AS INTEGER) AS n_months, first_month, last_month, gain
FROM (SELECT DISTINCT cd FROM m) c LEFT JOIN s ON c.cd = s.cd LEFT JOIN dk ON c.cd = dk.cd
