SELECT decile, count(*) AS zip_count, sum(population)::BIGINT AS population, sum(total_crimes)::BIGINT AS total_crimes,
       sum(street_crimes)::BIGINT AS street_crimes, 1000 * sum(total_crimes) / sum(population) AS crimes_per_1000
FROM (SELECT *, (1 + 10 * (row_number() OVER (ORDER BY median_income, zip_code) - 1) // count(*) OVER ())::INT AS decile
      FROM zip_totals WHERE population > 0 AND median_income IS NOT NULL)
GROUP BY decile
