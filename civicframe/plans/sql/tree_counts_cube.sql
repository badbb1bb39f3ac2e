-- Grouped tree counts with the subtotals of every choice of keys.
WITH d AS (SELECT DISTINCT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS spc_common, health, steward, tree_id FROM trees)
SELECT concat_ws(',', CASE WHEN GROUPING(boroname) = 0 THEN 'boroname' END, CASE WHEN GROUPING(spc_common) = 0 THEN 'spc_common' END,
                 CASE WHEN GROUPING(health) = 0 THEN 'health' END, CASE WHEN GROUPING(steward) = 0 THEN 'steward' END) AS grouped_by,
       boroname, spc_common, health, steward, count(tree_id) AS count_tree_id
FROM d GROUP BY CUBE (boroname, spc_common, health, steward)
