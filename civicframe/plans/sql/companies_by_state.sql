-- Companies per state over distinct rows, numbered by count descending, then state.
WITH c AS (SELECT DISTINCT * FROM companies)
SELECT state AS State, count(*) AS Count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, state ASC) AS INTEGER) AS position
FROM c
GROUP BY state
