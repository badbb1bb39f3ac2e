-- Distinct companies whose company_id is present and unambiguous; NaN revenue as null.
WITH d AS (SELECT DISTINCT company_id, rank, name, growth_rate,
                         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
                         industry, employees, city, state FROM companies),
k AS (SELECT company_id FROM d WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k ON d.company_id = k.company_id
