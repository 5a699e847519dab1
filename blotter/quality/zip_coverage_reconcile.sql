SELECT zip_code, coalesce(blocks, 0) AS block_count, coalesce(listings, 0) AS income_rows, population,
       CASE WHEN blocks IS NULL THEN 'no_census' WHEN listings IS NULL THEN 'no_income'
            WHEN coalesce(population, 0) <= 0 THEN 'no_population' WHEN amounts = 0 THEN 'no_amount'
            ELSE 'ok' END AS verdict
FROM (SELECT zip_code, count(*) AS blocks, sum(pop20)::BIGINT AS population
      FROM flat_blocks WHERE zip_code IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT zip_code, count(*) AS listings, count(median_income) AS amounts FROM clean_incomes GROUP BY ALL)
USING (zip_code)
