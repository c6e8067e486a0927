-- Ids with more than one row: rows and distinct versions.
SELECT id, sum(copies) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS copies FROM accidents GROUP BY ALL) GROUP BY id HAVING sum(copies) > 1
