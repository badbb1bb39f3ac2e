-- The place of each complete company in its industry by revenue per employee.
WITH c AS (SELECT DISTINCT * FROM companies WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(growth_rate) AND NOT isnan(revenue) AND employees > 0),
r AS (SELECT company_id, industry, revenue / employees AS v FROM c)
SELECT company_id, industry, v AS revenue_per_employee, count(*) OVER i AS n_peers,
       rank() OVER (PARTITION BY industry ORDER BY v DESC) AS position,
       (rank() OVER (PARTITION BY industry ORDER BY v) - 1) / nullif(count(*) OVER i - 1, 0) AS share_below
FROM r WINDOW i AS (PARTITION BY industry)
