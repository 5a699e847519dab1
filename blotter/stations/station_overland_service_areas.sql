WITH RECURSIVE reach(feature_id, hops, division) AS (
    SELECT feature_id, 0, division FROM station_sites JOIN covering_blocks ON lat = site_lat AND lon = site_lon
    WHERE division IS NOT NULL
    UNION SELECT neighbour_id, hops + 1, division FROM reach JOIN block_neighbours USING (feature_id) WHERE hops < 20)
SELECT feature_id, hops, division FROM flat_blocks LEFT JOIN reach USING (feature_id)
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY hops, division) = 1
