SELECT dispatching_base_num,
       CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' ELSE 'e/' END)
                 || CASE WHEN length(to_hex(n)) < 3 THEN lpad(lower(to_hex(n)), 3, '0') ELSE lower(to_hex(n)) END
       END AS base_code,
       trips
FROM (SELECT dispatching_base_num, TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n, count(*) AS trips
      FROM fhv_trips GROUP BY 1)
