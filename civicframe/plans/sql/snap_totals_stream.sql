-- Current recipients of each borough and month, and how restatements changed them.
WITH t AS (SELECT DISTINCT TRY_CAST(substr(month, 1, 10) AS DATE) AS month, boro, cd,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_recipients, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_recipients,
             CASE WHEN regexp_full_match(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(bc_snap_households, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS bc_snap_households,
             fetched_at
      FROM snap),
v AS (SELECT month, cd, arg_max(boro, fetched_at) AS boro, count(DISTINCT fetched_at) AS versions,
             max(struct_pack(at := fetched_at, n := bc_snap_recipients)).n AS last_n,
             min(struct_pack(at := fetched_at, n := bc_snap_recipients)).n AS first_n FROM t GROUP BY month, cd)
SELECT boro, month, CAST(sum(last_n) AS BIGINT) AS recipients, count(*) FILTER (versions > 1) AS n_restated,
       CAST(coalesce(sum(last_n - first_n), 0) AS BIGINT) AS revised_by
FROM v GROUP BY boro, month
