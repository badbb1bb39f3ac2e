-- Each industry's share of its state's head count, complete rows only.
WITH c AS (SELECT DISTINCT * FROM companies),
k AS (SELECT * FROM c WHERE company_id IS NOT NULL AND rank IS NOT NULL AND name IS NOT NULL
          AND growth_rate IS NOT NULL AND NOT isnan(growth_rate)
          AND revenue IS NOT NULL AND NOT isnan(revenue)
          AND industry IS NOT NULL AND employees IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL),
s AS (SELECT state AS State, industry AS Industry, CAST(sum(employees) AS BIGINT) AS employees
      FROM k GROUP BY state, industry)
SELECT State, Industry, employees,
       CAST(sum(employees) OVER (PARTITION BY State) AS BIGINT) AS state_employees,
       employees / nullif(CAST(sum(employees) OVER (PARTITION BY State) AS DOUBLE), 0) AS share
FROM s
