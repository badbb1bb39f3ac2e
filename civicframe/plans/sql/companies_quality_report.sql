-- Problem rows of the company export by kind.
WITH g AS (SELECT company_id, rank, name, growth_rate, revenue, industry, employees, city, state,
                  count(*) AS copies
           FROM companies
           GROUP BY ALL),
r AS (SELECT
        CAST(sum(copies - 1) AS BIGINT) AS duplicate_row,
        count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS revenue_missing,
        count(*) FILTER (WHERE employees IS NULL) AS employees_missing,
        count(*) FILTER (WHERE industry IS NULL) AS industry_missing,
        count(*) FILTER (WHERE regexp_replace(state, '^\s+|\s+$', '', 'g') = '') AS state_blank,
        count(*) FILTER (WHERE regexp_replace(state, '^\s+|\s+$', '', 'g') <> '' AND state <> upper(state)) AS state_not_upper,
        count(*) FILTER (WHERE industry <> regexp_replace(industry, '^\s+|\s+$', '', 'g')
                            OR name <> regexp_replace(name, '^\s+|\s+$', '', 'g')) AS text_untrimmed
      FROM g)
SELECT issue, n_rows FROM r
UNPIVOT (n_rows FOR issue IN (duplicate_row, revenue_missing, employees_missing, industry_missing,
                              state_blank, state_not_upper, text_untrimmed))
