-- Each species' share of a district's live trees, numbered by count.
WITH d AS (SELECT DISTINCT * FROM trees),
c AS (SELECT cb_num, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp, count(*) AS n_trees FROM d WHERE status = 'Alive' GROUP BY ALL),
t AS (SELECT *, CAST(sum(n_trees) OVER (PARTITION BY cb_num) AS BIGINT) AS district_total FROM c)
SELECT cb_num, sp AS spc_common, n_trees, district_total, n_trees / district_total AS share,
       CAST(row_number() OVER (PARTITION BY cb_num ORDER BY n_trees DESC, sp ASC) AS INTEGER) AS position
FROM t WHERE sp IS NOT NULL
