-- Distinct census rows whose tree_id is present and unambiguous.
WITH d AS (SELECT DISTINCT * FROM trees),
k AS (SELECT tree_id FROM d WHERE tree_id IS NOT NULL GROUP BY tree_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k ON d.tree_id = k.tree_id
