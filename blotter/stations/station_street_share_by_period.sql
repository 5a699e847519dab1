SELECT division, period, count(*) AS total_crimes, count_if(on_street)::BIGINT AS street_crimes,
       100 * street_crimes / total_crimes AS street_pct
FROM served_incidents WHERE period IS NOT NULL GROUP BY division, period
