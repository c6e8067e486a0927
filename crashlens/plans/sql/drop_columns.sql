-- The raw table without the end coordinates.
SELECT * EXCLUDE (end_lat, end_lng) FROM accidents
