SELECT *, (row_number() OVER (PARTITION BY division, year ORDER BY crime_total DESC, month DESC))::INT AS ranking
FROM (SELECT division, year(day)::INT AS year, month(day)::INT AS month, count(*) AS crime_total,
             avg(distance_miles) AS average_distance
      FROM served_incidents WHERE day IS NOT NULL GROUP BY ALL)
QUALIFY ranking <= 3
