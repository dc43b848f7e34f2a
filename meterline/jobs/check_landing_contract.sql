WITH declared(column_name, expected_type) AS (VALUES
    ('vendorid', 'int'), ('tpep_pickup_datetime', 'timestamp_ntz'), ('tpep_dropoff_datetime', 'timestamp_ntz'),
    ('passenger_count', 'int'), ('trip_distance', 'double'), ('ratecodeid', 'int'),
    ('store_and_fwd_flag', 'string'), ('pulocationid', 'int'), ('dolocationid', 'int'), ('payment_type', 'int'),
    ('fare_amount', 'double'), ('extra', 'double'), ('mta_tax', 'double'), ('tip_amount', 'double'),
    ('tolls_amount', 'double'), ('total_amount', 'double'), ('pickup_datetime', 'timestamp_ntz'),
    ('extracted_at', 'timestamp_ntz')),
actual AS (
    SELECT lower(column_name) AS column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                            ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE landed_trips))
SELECT coalesce(d.column_name, a.column_name) AS column_name, d.expected_type, a.actual_type,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'extra' ELSE 'type' END AS problem
FROM declared AS d FULL OUTER JOIN actual AS a ON d.column_name = a.column_name
WHERE a.column_name IS NULL OR d.column_name IS NULL OR d.expected_type <> a.actual_type
