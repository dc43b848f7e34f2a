SELECT 'taxi_zones' AS target, 'locationid' AS column_name, count(*) AS failures,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'taxi_zones', 'zone', count(*), CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM (SELECT zone FROM taxi_zones WHERE zone IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'payment_types', 'payment_type', count(*), CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM (SELECT payment_type FROM payment_types WHERE payment_type IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'payment_lookup', 'payment_type_id', count(*), CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM (SELECT payment_type_id FROM payment_lookup WHERE payment_type_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
