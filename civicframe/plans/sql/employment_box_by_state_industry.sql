-- Head-count box plots for every (state, industry) pair of complete rows.
WITH c AS (SELECT DISTINCT * FROM companies),
k AS (SELECT * FROM c WHERE company_id IS NOT NULL AND rank IS NOT NULL AND name IS NOT NULL
          AND growth_rate IS NOT NULL AND NOT isnan(growth_rate)
          AND revenue IS NOT NULL AND NOT isnan(revenue)
          AND industry IS NOT NULL AND employees IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL),
q AS (SELECT state, industry, count(*) AS n, avg(employees) AS mean,
             CAST(quantile_cont(employees, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(employees, 0.5) AS DOUBLE) AS median,
             CAST(quantile_cont(employees, 0.75) AS DOUBLE) AS q3
      FROM k GROUP BY state, industry),
f AS (SELECT k.state, k.industry, k.employees,
             q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
      FROM k JOIN q ON k.state = q.state AND k.industry = q.industry),
w AS (SELECT state, industry,
             min(employees) FILTER (WHERE employees >= lo AND employees <= hi) AS whisker_low,
             max(employees) FILTER (WHERE employees >= lo AND employees <= hi) AS whisker_high,
             count(*) FILTER (WHERE employees < lo OR employees > hi) AS n_outliers
      FROM f GROUP BY state, industry)
SELECT q.state AS State, q.industry AS Industry, q.n, q.mean, q.q1, q.median, q.q3,
       w.whisker_low, w.whisker_high, w.n_outliers
FROM q JOIN w ON q.state = w.state AND q.industry = w.industry
