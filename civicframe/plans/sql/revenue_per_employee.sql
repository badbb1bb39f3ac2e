-- Revenue over head count per industry as a ratio of sums, complete rows only.
WITH c AS (SELECT DISTINCT * FROM companies),
k AS (SELECT * FROM c WHERE company_id IS NOT NULL AND rank IS NOT NULL AND name IS NOT NULL
          AND growth_rate IS NOT NULL AND NOT isnan(growth_rate)
          AND revenue IS NOT NULL AND NOT isnan(revenue)
          AND industry IS NOT NULL AND employees IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL),
t AS (SELECT industry AS Industry, sum(revenue) AS Revenue, CAST(sum(employees) AS BIGINT) AS Employees
      FROM k GROUP BY industry)
SELECT Industry, Revenue, Employees, Revenue / nullif(Employees, 0) AS RevenuePerEmployee,
       CAST(row_number() OVER (ORDER BY Revenue / nullif(Employees, 0) DESC NULLS LAST, Industry ASC) AS INTEGER) AS position
FROM t
