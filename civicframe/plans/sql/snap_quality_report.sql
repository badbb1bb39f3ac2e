-- Problem rows of the landed benefit pages by kind.
WITH dk AS (SELECT borough, cd_number, cd_name,
             CASE borough WHEN 'Bronx' THEN 'B' WHEN 'Brooklyn' THEN 'K' WHEN 'Manhattan' THEN 'M'
                          WHEN 'Queens' THEN 'Q' WHEN 'Staten Island' THEN 'S' END AS boroughcode,
             right('00' || cd_number, 2) AS cd_number2,
             (CASE borough WHEN 'Bronx' THEN 'B' WHEN 'Brooklyn' THEN 'K' WHEN 'Manhattan' THEN 'M'
                           WHEN 'Queens' THEN 'Q' WHEN 'Staten Island' THEN 'S' END) || right('00' || cd_number, 2) AS cd,
             TRY_CAST((CASE borough WHEN 'Manhattan' THEN '1' WHEN 'Bronx' THEN '2' WHEN 'Brooklyn' THEN '3'
                                    WHEN 'Queens' THEN '4' WHEN 'Staten Island' THEN '5' END)
                      || right('00' || cd_number, 2) AS INTEGER) AS boro_cd
      FROM districts),
g AS (SELECT month, boro, cd, bc_snap_recipients, bc_snap_households, fetched_at, count(*) AS copies FROM snap GROUP BY ALL),
k AS (SELECT *, fetched_at < max(fetched_at) OVER (PARTITION BY TRY_CAST(substr(month, 1, 10) AS DATE), cd) AS superseded,
             regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS txt FROM g),
n AS (SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(txt AS DECIMAL(38,9)) END AS num FROM k),
r AS (SELECT CAST(sum(copies - 1) AS BIGINT) AS duplicate_row,
             count(*) FILTER (WHERE superseded) AS superseded,
             count(*) FILTER (WHERE NOT superseded AND (bc_snap_recipients IS NULL OR txt = '')) AS missing_count,
             count(*) FILTER (WHERE NOT superseded AND txt <> '' AND num IS NULL) AS unreadable_count,
             count(*) FILTER (WHERE NOT superseded AND num < 0) AS negative_count,
             count(*) FILTER (WHERE NOT superseded AND cd NOT IN (SELECT cd FROM dk WHERE cd IS NOT NULL)) AS unknown_district
      FROM n)
SELECT issue, n_rows FROM r UNPIVOT (n_rows FOR issue IN (duplicate_row, superseded, missing_count, unreadable_count, negative_count, unknown_district))
