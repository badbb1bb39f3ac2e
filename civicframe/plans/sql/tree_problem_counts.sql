-- Trees per borough and problem tag, once for each different tag of a tree.
WITH d AS (SELECT DISTINCT * FROM trees),
t AS (SELECT tree_id, boroname, CASE WHEN problems IS NULL THEN [NULL] ELSE string_split(problems, ',') END AS tags FROM d),
u AS (SELECT tree_id, boroname, trim(unnest(tags), ' ') AS problem FROM t)
SELECT boroname, problem, count(*) AS count_tree_id
FROM (SELECT DISTINCT * FROM u WHERE problem IS NULL OR problem <> '') GROUP BY ALL
