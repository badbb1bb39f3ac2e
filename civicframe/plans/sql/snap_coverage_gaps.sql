-- District codes and months in the published span with no benefit row.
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
p AS (SELECT DISTINCT cd, TRY_CAST(substr(month, 1, 10) AS DATE) AS month FROM snap),
span AS (SELECT min(date_trunc('month', month)) AS lo, max(date_trunc('month', month)) AS hi FROM p),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
codes AS (SELECT DISTINCT cd FROM dk WHERE cd IS NOT NULL)
SELECT codes.cd, months.month FROM codes, months
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.cd = codes.cd AND p.month = months.month)
