SELECT area_name AS booked_division, i.division AS nearest_division, count(*) AS crime_count,
       avg(i.distance_miles) AS nearest_miles, avg(booked.distance_miles) AS booked_miles
FROM served_incidents AS i
LEFT JOIN point_distances AS booked ON booked.lat = i.lat AND booked.lon = i.lon AND booked.division = area_name
GROUP BY ALL
