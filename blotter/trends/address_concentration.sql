WITH counts AS (
    SELECT area_name, address_key, count(*) AS incidents FROM parsed_incidents
    WHERE area_name IS NOT NULL AND address_key IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER busiest_first AS place, sum(incidents) OVER busiest_first AS so_far,
           sum(incidents) OVER (PARTITION BY area_name) AS total, count(*) OVER (PARTITION BY area_name) AS n
    FROM counts WINDOW busiest_first AS (PARTITION BY area_name ORDER BY incidents DESC, address_key))
SELECT area_name, total::BIGINT AS crime_count, n AS address_count,
       min(place) FILTER (2 * so_far >= total) AS addresses_for_half,
       sum((n + 1 - 2 * place) * incidents) / (n * total) AS gini
FROM ranked GROUP BY area_name, total, n
