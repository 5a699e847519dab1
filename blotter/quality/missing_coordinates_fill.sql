WITH usual AS (
    SELECT address_key, lat, lon, count(*) AS support
    FROM parsed_incidents WHERE is_located GROUP BY address_key, lat, lon
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY support DESC, lat, lon) = 1)
SELECT dr_no, address_key, usual.lat, usual.lon, coalesce(support, 0) AS support
FROM parsed_incidents LEFT JOIN usual USING (address_key)
WHERE NOT is_located
