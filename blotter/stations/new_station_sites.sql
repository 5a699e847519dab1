WITH RECURSIVE uncovered AS (
    SELECT * FROM incident_locations ANTI JOIN (FROM ranked_divisions WHERE distance_miles <= 0.5) USING (lat, lon)),
options AS (
    SELECT lat, lon, crime_count, list([node_y, node_x]) AS nodes
    FROM nodes_within_half_mile SEMI JOIN uncovered USING (lat, lon) GROUP BY ALL),
picks(chosen, newly_covered, still_uncovered) AS (
    SELECT []::INT[][], 0::BIGINT, sum(crime_count)::BIGINT FROM uncovered
    UNION ALL
    SELECT list_append(chosen, node), sum(crime_count), still_uncovered - sum(crime_count)
    FROM (SELECT *, unnest(nodes) AS node FROM picks, options
          WHERE len(chosen) < 10 AND NOT list_has_any(nodes, chosen))
    GROUP BY chosen, still_uncovered, node
    QUALIFY row_number() OVER (ORDER BY sum(crime_count) DESC, node) = 1)
SELECT len(chosen)::INT AS pick_no, chosen[-1][1] AS node_y, chosen[-1][2] AS node_x, newly_covered, still_uncovered
FROM picks WHERE len(chosen) > 0
