-- Rows and columns of the raw table.
SELECT count(*) AS n_rows, 49 AS n_columns FROM accidents
