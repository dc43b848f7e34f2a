SELECT 'yellow_trips' AS table_name, count(*) AS rows FROM yellow_trips
UNION ALL SELECT 'green_trips', count(*) FROM green_trips
UNION ALL SELECT 'fhv_trips', count(*) FROM fhv_trips
UNION ALL SELECT 'hvfhv_trips', count(*) FROM hvfhv_trips
UNION ALL SELECT 'landed_trips', count(*) FROM landed_trips
