WITH reaches AS (
    SELECT DISTINCT division, unnest([1, 2, 5]) AS radius_miles FROM station_sites WHERE division IS NOT NULL),
reached AS (
    SELECT division, radius_miles, crime_count, count(*) OVER (PARTITION BY lat, lon, radius_miles) AS divisions
    FROM ranked_divisions JOIN reaches USING (division) WHERE distance_miles <= radius_miles)
SELECT division, radius_miles, coalesce(sum(crime_count), 0)::BIGINT AS crime_count,
       sum(if(divisions = 1, crime_count, 0))::BIGINT AS sole_count
FROM reaches LEFT JOIN reached USING (division, radius_miles) GROUP BY ALL
