-- Per district: live trees, health index and September 2020 recipients, ranked.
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
d AS (SELECT DISTINCT * FROM trees),
a AS (SELECT cb_num, count(*) FILTER (WHERE status = 'Alive') AS n_alive,
             sum(CASE WHEN status = 'Alive' THEN CASE health WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 WHEN 'Good' THEN 3 END END) AS score FROM d GROUP BY cb_num),
r AS (SELECT cd, bc_snap_recipients AS recipients_2020 FROM f WHERE year(month) = 2020 AND month(month) = 9),
p AS (SELECT k.cd, k.cd_name, k.borough, coalesce(a.n_alive, 0) AS n_alive,
             coalesce(a.score, 0) / nullif(coalesce(a.n_alive, 0), 0) AS health_index, r.recipients_2020,
             CAST(1000 AS DOUBLE) * coalesce(a.n_alive, 0) / (CASE WHEN r.recipients_2020 > 0 THEN r.recipients_2020 END) AS trees_per_1000
      FROM dk k LEFT JOIN a ON a.cb_num = k.boro_cd LEFT JOIN r ON r.cd = k.cd
      WHERE k.cd IS NOT NULL AND k.boro_cd IS NOT NULL)
SELECT *, CAST(row_number() OVER (ORDER BY trees_per_1000 ASC NULLS LAST, cd ASC) AS INTEGER) AS position FROM p
