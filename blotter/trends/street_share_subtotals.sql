SELECT grouping(year, area_name, period)::INT AS total_level, year, area_name, period, count(*) AS total_crimes,
       count_if(on_street)::BIGINT AS street_crimes, 100 * street_crimes / total_crimes AS street_pct
FROM (SELECT *, year(day)::INT AS year FROM parsed_incidents WHERE day IS NOT NULL AND period IS NOT NULL)
GROUP BY CUBE (year, area_name, period) HAVING count(*) > 0
