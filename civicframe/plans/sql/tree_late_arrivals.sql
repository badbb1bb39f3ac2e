-- Census rows per borough and survey month, and how many landed late.
WITH d AS (SELECT DISTINCT * FROM trees),
m AS (SELECT boroname, CAST(date_trunc('month', (DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER))) AS DATE) AS month,
             epoch_us(loaded_at) - epoch_us(created_at) > 604800000000 AS late FROM d)
SELECT boroname, month, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM m GROUP BY boroname, month
