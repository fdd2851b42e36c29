-- The stored chargers that have a usable position.
SELECT * FROM stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND lat != 0 AND lon != 0
