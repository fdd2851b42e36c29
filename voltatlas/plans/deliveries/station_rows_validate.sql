WITH delivered AS {{delivered_stations}}
SELECT row_id, 'no_state' AS problem, source_file FROM delivered WHERE state IS NULL OR state = ''
UNION ALL
SELECT row_id, 'no_district', source_file FROM delivered WHERE district_v1 IS NULL OR district_v1 = ''
UNION ALL
SELECT row_id, 'no_position', source_file FROM delivered WHERE lat = 0 OR lon = 0
UNION ALL
SELECT row_id, 'position_out_of_range', source_file FROM delivered
WHERE lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
UNION ALL
SELECT row_id, 'no_connectors', source_file FROM delivered WHERE total_connector <= 0
