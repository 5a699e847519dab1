SELECT zip_code, population, total_crimes AS crime_count, median_income,
       1000 * total_crimes / nullif(population, 0) AS crimes_per_1000
FROM zip_totals
