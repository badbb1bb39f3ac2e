-- The first six distinct companies by rank, then company_id.
WITH c AS (SELECT DISTINCT * FROM companies)
SELECT CAST(row_number() OVER (ORDER BY rank, company_id) AS INTEGER) AS position,
       company_id, rank, name, growth_rate, revenue, industry, employees, city, state
FROM c
ORDER BY rank, company_id
LIMIT 6
