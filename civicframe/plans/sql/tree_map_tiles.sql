-- Trees per web-map tile, each zoom level counted on its own.
WITH d AS (SELECT DISTINCT tree_id, latitude, longitude, status, health FROM trees WHERE abs(latitude) <= 85 AND longitude >= -180 AND longitude < 180),
t AS (SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ** zoom * (longitude + 180) / 360) AS INTEGER) AS x,
             CAST(floor(2 ** zoom * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS INTEGER) AS y,
             status = 'Alive' AS alive, CASE health WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 WHEN 'Good' THEN 3 END AS score
      FROM d, range(10, 19) z(zoom))
SELECT zoom, x, y, count(*) AS n_trees, count(*) FILTER (alive) AS n_alive,
       coalesce(sum(score) FILTER (alive), 0) / nullif(count(*) FILTER (alive), 0) AS health_index
FROM t GROUP BY zoom, x, y
