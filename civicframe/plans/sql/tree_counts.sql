-- Trees per borough, species, health and stewardship.
WITH d AS (SELECT DISTINCT * FROM trees)
SELECT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS spc_common, health, steward, count(tree_id) AS count_tree_id
FROM d GROUP BY ALL
