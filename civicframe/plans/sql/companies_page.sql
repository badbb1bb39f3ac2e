-- The second page of five distinct companies ordered by company_id.
WITH c AS (SELECT DISTINCT * FROM companies),
n AS (SELECT CAST(row_number() OVER (ORDER BY company_id) AS BIGINT) AS position, * FROM c)
SELECT position, company_id, rank, name, growth_rate, revenue, industry, employees, city, state
FROM n WHERE position BETWEEN 6 AND 10
