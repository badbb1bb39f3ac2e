-- Every shape with its tree count, live trees and trees per square mile.
WITH d AS (SELECT DISTINCT * FROM trees),
ids AS (SELECT CASE WHEN regexp_full_match(regexp_replace(borough_cd_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(borough_cd_id, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS INTEGER) END AS borough_cd_id,
                   geometry, shape_area, shape_leng
        FROM boundaries),
a AS (SELECT cb_num, count(*) AS n_trees, count(*) FILTER (WHERE status = 'Alive') AS n_alive FROM d GROUP BY cb_num)
SELECT i.borough_cd_id, i.geometry, coalesce(a.n_trees, 0) AS n_trees, coalesce(a.n_alive, 0) AS n_alive,
       coalesce(a.n_trees, 0) / (i.shape_area / 27878400) AS trees_per_sq_mile
FROM ids i LEFT JOIN a ON a.cb_num = i.borough_cd_id
