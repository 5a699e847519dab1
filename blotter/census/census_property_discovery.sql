SELECT member.key AS property,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(member.type)
            WHEN regexp_full_match(member.value, '-?\d+') THEN 'integer' ELSE 'decimal' END AS json_type,
       count(DISTINCT (file_id, feature_no)) AS feature_count, count(DISTINCT file_id) AS file_count
FROM census_features, json_each(feature, '$.properties') AS member
WHERE json_type(feature, '$.properties') = 'OBJECT'
GROUP BY ALL
