-- Distinct census rows per borough and UTC survey day.
WITH d AS (SELECT DISTINCT * FROM trees)
SELECT boroname, DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER) AS survey_date, count(*) AS n_trees
FROM d GROUP BY ALL
