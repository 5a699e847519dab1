WITH cells AS (
    SELECT floor(lat_text::DECIMAL(30, 25) * 200)::INT AS cell_y, floor(lon_text::DECIMAL(30, 25) * 200)::INT AS cell_x,
           count(*) AS crimes
    FROM parsed_incidents WHERE is_located GROUP BY ALL),
overall AS (SELECT count(*) AS n, avg(crimes) AS m, stddev_pop(crimes) AS s FROM cells)
SELECT a.cell_y, a.cell_x, a.crimes AS crime_count, count(*)::INT AS near_cells, sum(b.crimes)::BIGINT AS near_count,
       if(s > 0 AND near_cells < n,
          (near_count - m * near_cells) / (s * sqrt((n * near_cells - near_cells ** 2) / (n - 1))), NULL) AS z_score
FROM overall, cells AS a
JOIN cells AS b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) <= 1
GROUP BY a.cell_y, a.cell_x, a.crimes, n, m, s
