SELECT zip_code, population_2020, median_income,
       round(round(100 * median_income / population_2020, 8)) / 100 AS per_capita_income_2020_2021
FROM (SELECT zip_code, sum(pop20)::BIGINT AS population_2020 FROM flat_blocks WHERE pop20 > 0 GROUP BY zip_code)
JOIN clean_incomes USING (zip_code)
WHERE median_income IS NOT NULL
