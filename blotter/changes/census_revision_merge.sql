WITH recounts AS (
    SELECT ctcb20 AS code, zcta20 AS zip_code, greatest(pop20, 0) AS population
    FROM typed_features WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_id DESC, feature_no DESC) = 1)
SELECT zip_code, count(earlier) AS blocks_before, count(later) AS blocks_after,
       coalesce(sum(earlier), 0)::BIGINT AS population_before, coalesce(sum(later), 0)::BIGINT AS population_after
FROM (SELECT zip_code, population AS earlier, NULL AS later FROM flat_blocks
      UNION ALL SELECT zip_code, NULL, population FROM flat_blocks ANTI JOIN recounts USING (code)
      UNION ALL SELECT zip_code, NULL, population FROM recounts)
WHERE zip_code IS NOT NULL GROUP BY zip_code
