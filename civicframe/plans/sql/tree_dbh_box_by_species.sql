-- Box-plot statistics of trunk diameter per species of live trees.
WITH d AS (SELECT DISTINCT * FROM trees),
k AS (SELECT lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS spc_common, tree_dbh AS v FROM d WHERE status = 'Alive' AND spc_common IS NOT NULL AND tree_dbh IS NOT NULL),
q AS (SELECT spc_common, count(*) AS n, avg(v) AS mean,
             CAST(quantile_cont(v, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(v, 0.5) AS DOUBLE) AS median,
             CAST(quantile_cont(v, 0.75) AS DOUBLE) AS q3
      FROM k GROUP BY spc_common),
fz AS (SELECT k.*, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
      FROM k k JOIN q ON k.spc_common = q.spc_common),
w AS (SELECT spc_common,
             min(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_low,
             max(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_high,
             count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
      FROM fz GROUP BY spc_common)
SELECT q.spc_common, q.n, q.mean, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high, w.n_outliers
FROM q JOIN w ON q.spc_common = w.spc_common
