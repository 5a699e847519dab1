SELECT lat, lon, ranking, division, distance_miles, crime_count FROM ranked_divisions WHERE ranking <= 3
