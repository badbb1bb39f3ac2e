-- Tree counts, good-health share and health index per district id.
WITH d AS (SELECT DISTINCT * FROM trees),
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
a AS (SELECT cb_num, count(*) AS n_trees, count(*) FILTER (WHERE status = 'Alive') AS n_alive,
             count(*) FILTER (WHERE status = 'Alive' AND health = 'Good') AS n_good,
             sum(CASE WHEN status = 'Alive' THEN CASE health WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 WHEN 'Good' THEN 3 END END) AS score
      FROM d GROUP BY cb_num)
SELECT a.cb_num, k.cd, k.cd_name, a.n_trees, a.n_alive, a.n_good / nullif(a.n_alive, 0) AS good_share,
       coalesce(a.score, 0) / nullif(a.n_alive, 0) AS health_index
FROM a LEFT JOIN (SELECT * FROM dk WHERE boro_cd IS NOT NULL) k ON a.cb_num = k.boro_cd
