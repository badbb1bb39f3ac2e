-- One series of (steward level, health index) points per borough and species.
WITH d AS (SELECT DISTINCT * FROM trees),
s AS (SELECT boroname, lower(regexp_replace(regexp_replace(spc_common, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sp, steward, health FROM d
      WHERE boroname IS NOT NULL AND spc_common IS NOT NULL AND steward IS NOT NULL),
i AS (SELECT boroname, sp, steward, coalesce(sum(CASE health WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 WHEN 'Good' THEN 3 END) / count(*), 0.0) AS idx, CASE steward WHEN 'None' THEN 1 WHEN '1or2' THEN 2 WHEN '3or4' THEN 3 WHEN '4orMore' THEN 4 END AS lvl
      FROM s GROUP BY boroname, sp, steward)
SELECT boroname, array_to_string(list_transform(regexp_extract_all(sp, '\p{L}+|\P{L}+'), lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') AS spc_common, array_agg({'x': lvl, 'y': idx} ORDER BY lvl NULLS LAST) AS series
FROM i GROUP BY boroname, sp
