-- Row and column counts of the five tables.
SELECT 'trees' AS table_name, (SELECT count(*) FROM trees) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE trees)) AS n_columns
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE companies)) AS n_columns
UNION ALL
SELECT 'snap' AS table_name, (SELECT count(*) FROM snap) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE snap)) AS n_columns
UNION ALL
SELECT 'districts' AS table_name, (SELECT count(*) FROM districts) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE districts)) AS n_columns
UNION ALL
SELECT 'boundaries' AS table_name, (SELECT count(*) FROM boundaries) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE boundaries)) AS n_columns
