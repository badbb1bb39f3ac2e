-- Count-weighted health index per borough and stewardship level.
WITH d AS (SELECT DISTINCT * FROM trees),
s AS (SELECT boroname, steward, health FROM d
      WHERE boroname IS NOT NULL AND spc_common IS NOT NULL AND steward IS NOT NULL)
SELECT boroname, steward, count(*) AS n_trees,
       coalesce(sum(CASE health WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 WHEN 'Good' THEN 3 END) / count(*), 0.0) AS overall_health_index,
       CASE steward WHEN 'None' THEN 1 WHEN '1or2' THEN 2 WHEN '3or4' THEN 3 WHEN '4orMore' THEN 4 END AS steward_level
FROM s GROUP BY boroname, steward
