SELECT node_y, node_x, sum(crime_count)::BIGINT AS crime_count,
       sum(crime_count * 12 / pi() * (1 - 4 * miles ** 2) ** 2) AS density
FROM nodes_within_half_mile WHERE miles < 0.5 GROUP BY node_y, node_x
