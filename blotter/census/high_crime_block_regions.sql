WITH RECURSIVE busy AS (
    SELECT feature_id, count(*) AS crime_count FROM placed_incidents WHERE feature_id IS NOT NULL
    GROUP BY feature_id HAVING count(*) >= 30),
links AS (
    SELECT feature_id, neighbour_id FROM block_neighbours
    WHERE feature_id IN (SELECT feature_id FROM busy) AND neighbour_id IN (SELECT feature_id FROM busy)),
reach(origin, feature_id) AS (
    SELECT feature_id, feature_id FROM busy
    UNION SELECT origin, neighbour_id FROM reach JOIN links USING (feature_id) WHERE neighbour_id > origin)
SELECT region_id, count(*) AS block_count, sum(crime_count)::BIGINT AS crime_count,
       sum(population)::BIGINT AS population
FROM (SELECT feature_id, min(origin) AS region_id FROM reach GROUP BY feature_id)
JOIN busy USING (feature_id) JOIN flat_blocks USING (feature_id)
GROUP BY region_id
