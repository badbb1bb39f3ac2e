-- Problem rows of the landed census by kind.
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
g AS (SELECT *, count(*) AS copies FROM trees GROUP BY ALL),
r AS (SELECT CAST(sum(copies - 1) AS BIGINT) AS duplicate_row,
             count(*) FILTER (WHERE status = 'Alive' AND spc_common IS NULL) AS alive_without_species,
             count(*) FILTER (WHERE status = 'Alive' AND health IS NULL) AS alive_without_health,
             count(*) FILTER (WHERE spc_common <> lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS species_not_normalized,
             count(*) FILTER (WHERE tree_dbh > 100) AS dbh_over_100,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dk WHERE dk.boro_cd = g.cb_num)) AS no_district
      FROM g)
SELECT issue, n_rows FROM r UNPIVOT (n_rows FOR issue IN (duplicate_row, alive_without_species, alive_without_health,
                                                            species_not_normalized, dbh_over_100, no_district))
