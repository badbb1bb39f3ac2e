-- Tree counts per borough and species with a column per health grade.
WITH d AS (SELECT DISTINCT * FROM trees),
s AS (SELECT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp, health FROM d WHERE boroname IS NOT NULL AND spc_common IS NOT NULL)
SELECT boroname, sp AS spc_common,
       count(*) FILTER (WHERE health = 'Good') AS good,
       count(*) FILTER (WHERE health = 'Fair') AS fair,
       count(*) FILTER (WHERE health = 'Poor') AS poor,
       count(*) FILTER (WHERE health IS NULL OR health NOT IN ('Good', 'Fair', 'Poor')) AS unknown,
       count(*) AS total
FROM s GROUP BY boroname, sp
