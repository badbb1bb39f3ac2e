-- Share of each health grade among a borough's trees with a species.
WITH d AS (SELECT DISTINCT * FROM trees),
s AS (SELECT boroname, health FROM d WHERE boroname IS NOT NULL AND spc_common IS NOT NULL),
c AS (SELECT boroname, health, count(*) AS total FROM s GROUP BY ALL),
t AS (SELECT *, CAST(sum(total) OVER (PARTITION BY boroname) AS BIGINT) AS total_in_borough FROM c)
SELECT boroname, health, total, total_in_borough, total / total_in_borough AS ratio FROM t WHERE health IS NOT NULL
