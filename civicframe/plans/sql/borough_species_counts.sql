-- Trees per species in the Bronx.
WITH d AS (SELECT DISTINCT * FROM trees)
SELECT lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS spc_common, count(tree_id) AS count_tree_id FROM d WHERE boroname = 'Bronx' GROUP BY 1
