SELECT zip_code, sum(pop20)::BIGINT AS population_2020
FROM flat_blocks WHERE zip_code IS NOT NULL GROUP BY zip_code HAVING population_2020 > 0
