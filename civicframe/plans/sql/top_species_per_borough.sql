-- The ten most common species per borough.
WITH d AS (SELECT DISTINCT * FROM trees),
c AS (SELECT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp, count(*) AS n FROM d
      WHERE boroname IS NOT NULL AND spc_common IS NOT NULL GROUP BY ALL),
r AS (SELECT boroname, CAST(row_number() OVER (PARTITION BY boroname ORDER BY n DESC, sp ASC) AS INTEGER) AS position,
             sp AS spc_common, n AS n_trees FROM c)
SELECT * FROM r WHERE position <= 10
