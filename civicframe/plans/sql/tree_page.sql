-- The second page of five distinct census rows by tree_id.
WITH d AS (SELECT DISTINCT * FROM trees),
n AS (SELECT CAST(row_number() OVER (ORDER BY tree_id) AS BIGINT) AS position, * FROM d)
SELECT * FROM n WHERE position BETWEEN 6 AND 10
