SELECT zoom::INT AS zoom, least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y, year(day)::INT AS year,
       count(*) AS total_crimes, count_if(on_street)::BIGINT AS street_crimes
FROM parsed_incidents, range(8, 17) AS zooms(zoom)
WHERE is_located AND day IS NOT NULL AND abs(lat) <= 85 GROUP BY ALL
