WITH ring_areas AS (
    SELECT feature_id, centre_lat, centre_lon, polygon_no, ring_no,
           abs(sum((x1 - x2) * (y1 + y2 - 2 * centre_lat))) / 2 AS area
    FROM block_edges JOIN block_boxes USING (feature_id) GROUP BY ALL)
SELECT feature_id, centre_lat, centre_lon,
       sum(if(ring_no = 1, area, -area)) * radians(3958.8) ** 2 * cos(radians(centre_lat)) AS square_miles,
       if(pop20 >= 0 AND square_miles > 0, pop20 / square_miles, NULL) AS residents_per_square_mile
FROM ring_areas JOIN flat_blocks USING (feature_id)
GROUP BY feature_id, centre_lat, centre_lon, pop20
