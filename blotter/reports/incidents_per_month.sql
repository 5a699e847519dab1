SELECT year(day)::INT AS year, month(day)::INT AS month, count(*) AS crime_total
FROM parsed_incidents WHERE day IS NOT NULL GROUP BY ALL
