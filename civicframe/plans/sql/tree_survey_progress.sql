-- Trees surveyed per borough and week with the running total.
WITH d AS (SELECT DISTINCT * FROM trees),
w AS (SELECT boroname, CAST((DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER)) - CAST(isodow((DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER))) - 1 AS INTEGER) AS DATE) AS week, count(*) AS n_surveyed
      FROM d GROUP BY ALL)
SELECT boroname, week, n_surveyed,
       CAST(sum(n_surveyed) OVER (PARTITION BY boroname ORDER BY week ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative
FROM w
