-- Shapes with a numeric id read as an integer; others left out.
WITH ids AS (SELECT CASE WHEN regexp_full_match(regexp_replace(borough_cd_id, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(borough_cd_id, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS INTEGER) END AS borough_cd_id,
                   geometry, shape_area, shape_leng
        FROM boundaries)
SELECT * FROM ids WHERE borough_cd_id IS NOT NULL
