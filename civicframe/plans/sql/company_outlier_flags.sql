-- Complete companies with their industry's head-count fences and an outlier flag.
WITH c AS (SELECT DISTINCT * FROM companies),
k AS (SELECT * FROM c WHERE company_id IS NOT NULL AND rank IS NOT NULL AND name IS NOT NULL
          AND growth_rate IS NOT NULL AND NOT isnan(growth_rate)
          AND revenue IS NOT NULL AND NOT isnan(revenue)
          AND industry IS NOT NULL AND employees IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL),
q AS (SELECT industry,
             CAST(quantile_cont(employees, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(employees, 0.75) AS DOUBLE) AS q3
      FROM k GROUP BY industry)
SELECT k.company_id, k.industry, k.employees,
       q.q1 - 1.5 * (q.q3 - q.q1) AS low_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS high_fence,
       (k.employees < q.q1 - 1.5 * (q.q3 - q.q1) OR k.employees > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM k JOIN q ON k.industry = q.industry
