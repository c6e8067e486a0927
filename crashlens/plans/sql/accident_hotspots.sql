WITH cells AS (
    SELECT floor(start_lat * 16)::INT AS cell_row, floor(start_lng * 16)::INT AS cell_col, count(*) AS n
    FROM accidents WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180 GROUP BY 1, 2
), totals AS (SELECT count(*)::DOUBLE AS k, avg(n) AS m, stddev_pop(n) AS s FROM cells),
near AS (
    SELECT c.cell_row, c.cell_col, c.n, sum(o.n)::DOUBLE AS total, count(*)::DOUBLE AS w
    FROM cells c JOIN cells o ON o.cell_row BETWEEN c.cell_row - 1 AND c.cell_row + 1 AND o.cell_col BETWEEN c.cell_col - 1 AND c.cell_col + 1
    GROUP BY ALL
)
SELECT cell_row, cell_col, n AS accidents_count,
       round((total - m * w) / nullif(s * sqrt((k * w - w * w) / nullif(k - 1, 0)), 0), 4) AS z_score
FROM near, totals
