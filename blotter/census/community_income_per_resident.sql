SELECT city, community, count(*) AS block_count, sum(population)::BIGINT AS population,
       sum(if(median_income IS NULL, 0, population))::BIGINT AS covered_population,
       sum(homes * median_income) / nullif(covered_population, 0) AS income_per_resident
FROM flat_blocks LEFT JOIN mean_incomes USING (zip_code)
GROUP BY city, community
