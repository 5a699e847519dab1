WITH RECURSIVE moves(move, division, site_lat, site_lon, crime_count, average_distance, next_lat, next_lon) AS (
    SELECT -1, division, site_lat, site_lon, 0::BIGINT, NULL::DOUBLE, site_lat, site_lon
    FROM station_sites WHERE division IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY division ORDER BY site_lat, site_lon) = 1
    UNION ALL
    SELECT move + 1, division, next_lat, next_lon, coalesce(sum(crimes), 0), sum(crimes * miles) / sum(crimes),
           coalesce(sum(crimes * lat) / sum(crimes), next_lat), coalesce(sum(crimes * lon) / sum(crimes), next_lon)
    FROM moves LEFT JOIN (
        SELECT division, lat, lon, place.crime_count AS crimes,
               2 * 3958.8 * asin(sqrt(least(1, sin(radians(next_lat - lat) / 2) ** 2
                   + cos(radians(lat)) * cos(radians(next_lat)) * sin(radians(next_lon - lon) / 2) ** 2))) AS miles
        FROM incident_locations AS place, moves
        QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY miles, division) = 1) USING (division)
    WHERE move < 10 GROUP BY move, division, next_lat, next_lon)
SELECT division, site_lat, site_lon, crime_count, average_distance FROM moves WHERE move = 10
