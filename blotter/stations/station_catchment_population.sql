WITH served_blocks AS (
    SELECT division, population FROM block_boxes JOIN flat_blocks USING (feature_id), station_sites
    WHERE division IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY feature_id ORDER BY sin(radians(site_lat - centre_lat) / 2) ** 2
        + cos(radians(centre_lat)) * cos(radians(site_lat)) * sin(radians(site_lon - centre_lon) / 2) ** 2, division))
SELECT division, coalesce(crimes, 0) AS crime_count, coalesce(blocks, 0) AS block_count,
       coalesce(people, 0)::BIGINT AS population, 1000 * crime_count / nullif(population, 0) AS crimes_per_1000
FROM (SELECT DISTINCT division FROM station_sites WHERE division IS NOT NULL)
LEFT JOIN (SELECT division, count(*) AS crimes FROM served_incidents GROUP BY ALL) USING (division)
LEFT JOIN (SELECT division, count(*) AS blocks, sum(population) AS people
           FROM served_blocks GROUP BY ALL) USING (division)
