-- One series of (health, ratio) points per borough and species.
WITH d AS (SELECT DISTINCT * FROM trees),
s AS (SELECT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp, health FROM d WHERE boroname IS NOT NULL AND spc_common IS NOT NULL),
c AS (SELECT boroname, sp, health, count(*) AS total FROM s GROUP BY ALL),
t AS (SELECT *, sum(total) OVER (PARTITION BY boroname, sp) AS tot FROM c)
SELECT boroname, array_to_string(list_transform(regexp_extract_all(sp, '\p{L}+|\P{L}+'), lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') AS spc_common, array_agg({'x': health, 'y': total / tot} ORDER BY health) AS series
FROM t WHERE health IS NOT NULL GROUP BY boroname, sp
