-- Join keys of every community district.
WITH dk AS (SELECT borough, cd_number, cd_name,
             CASE borough WHEN 'Bronx' THEN 'B' WHEN 'Brooklyn' THEN 'K' WHEN 'Manhattan' THEN 'M'
                          WHEN 'Queens' THEN 'Q' WHEN 'Staten Island' THEN 'S' END AS boroughcode,
             right('00' || cd_number, 2) AS cd_number2,
             (CASE borough WHEN 'Bronx' THEN 'B' WHEN 'Brooklyn' THEN 'K' WHEN 'Manhattan' THEN 'M'
                           WHEN 'Queens' THEN 'Q' WHEN 'Staten Island' THEN 'S' END) || right('00' || cd_number, 2) AS cd,
             TRY_CAST((CASE borough WHEN 'Manhattan' THEN '1' WHEN 'Bronx' THEN '2' WHEN 'Brooklyn' THEN '3'
                                    WHEN 'Queens' THEN '4' WHEN 'Staten Island' THEN '5' END)
                      || right('00' || cd_number, 2) AS INTEGER) AS boro_cd
      FROM districts)
SELECT * FROM dk
