-- One copy of each distinct accident row.
SELECT DISTINCT * FROM accidents
