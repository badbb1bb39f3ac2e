-- Median growth rate and revenue per employee of each industry, complete rows only.
WITH c AS (SELECT DISTINCT * FROM companies),
k AS (SELECT * FROM c WHERE company_id IS NOT NULL AND rank IS NOT NULL AND name IS NOT NULL
          AND growth_rate IS NOT NULL AND NOT isnan(growth_rate)
          AND revenue IS NOT NULL AND NOT isnan(revenue)
          AND industry IS NOT NULL AND employees IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL)
SELECT industry AS Industry, count(*) AS n, median(growth_rate) AS median_growth_rate,
       sum(revenue) / nullif(sum(employees), 0) AS RevenuePerEmployee
FROM k GROUP BY industry
