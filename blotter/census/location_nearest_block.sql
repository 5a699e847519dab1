SELECT lat, lon, crime_count, best.feature_id, best.miles AS distance_miles
FROM (SELECT lat, lon, crime_count,
             min({'miles': 2 * 3958.8 * asin(sqrt(least(1, sin(radians(centre_lat - lat) / 2) ** 2
                      + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(centre_lon - lon) / 2) ** 2))),
                  'feature_id': feature_id}) AS best
      FROM incident_locations, block_boxes GROUP BY ALL)
