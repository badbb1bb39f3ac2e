-- Live trees per city block, most first, with the page of 1,000 rows that each is on.
WITH b AS (SELECT block_id, count(DISTINCT tree_id) AS count_tree_id FROM trees WHERE status = 'Alive' GROUP BY block_id),
n AS (SELECT *, row_number() OVER (ORDER BY count_tree_id DESC, block_id) AS position FROM b)
SELECT CAST((position - 1) // 1000 AS INTEGER) AS page, position, block_id, count_tree_id FROM n
