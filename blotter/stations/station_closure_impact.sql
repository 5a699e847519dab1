SELECT closed.division AS closed_division, backup.division AS backup_division, count(*) AS crime_count,
       avg(closed.distance_miles) AS miles_before, avg(backup.distance_miles) AS miles_after,
       max(backup.distance_miles) AS worst_miles
FROM served_incidents AS closed JOIN ranked_divisions AS backup USING (lat, lon)
WHERE backup.ranking = 2 GROUP BY ALL
