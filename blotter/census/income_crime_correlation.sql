WITH zips AS (SELECT * FROM zip_totals WHERE population > 0 AND median_income IS NOT NULL),
yearly AS (
    SELECT zip_code, year(day)::INT AS year, count(*) AS crimes
    FROM placed_incidents SEMI JOIN zips USING (zip_code) WHERE day IS NOT NULL GROUP BY ALL)
SELECT year, count(*) AS zip_count, nullif(corr(median_income, coalesce(crimes, 0) / population), 'nan') AS correlation
FROM zips CROSS JOIN (SELECT DISTINCT year FROM yearly) LEFT JOIN yearly USING (zip_code, year)
GROUP BY year
