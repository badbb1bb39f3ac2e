-- Species with at least 1% of a borough's live trees that have a species.
WITH d AS (SELECT DISTINCT * FROM trees),
c AS (SELECT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp, count(*) AS n_trees FROM d
      WHERE status = 'Alive' AND spc_common IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(n_trees) OVER (PARTITION BY boroname) AS tot FROM c)
SELECT boroname, sp AS spc_common, n_trees FROM t WHERE n_trees * 100 >= tot
