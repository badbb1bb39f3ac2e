-- Missing count, minimum, quartiles, mean and maximum of each numeric column.
WITH c AS (SELECT DISTINCT * FROM companies),
l AS (
  SELECT 'company_id' AS column_name, CAST(company_id AS DOUBLE) AS v FROM c
  UNION ALL SELECT 'rank', CAST(rank AS DOUBLE) FROM c
  UNION ALL SELECT 'growth_rate', CASE WHEN isnan(growth_rate) THEN NULL ELSE growth_rate END FROM c
  UNION ALL SELECT 'revenue', CASE WHEN isnan(revenue) THEN NULL ELSE revenue END FROM c
  UNION ALL SELECT 'employees', CAST(employees AS DOUBLE) FROM c)
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_missing, min(v) AS min,
       CAST(quantile_cont(v, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont(v, 0.5) AS DOUBLE) AS median,
       avg(v) AS mean,
       CAST(quantile_cont(v, 0.75) AS DOUBLE) AS q3, max(v) AS max
FROM l GROUP BY column_name
