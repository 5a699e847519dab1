WITH RECURSIVE baskets AS (
    SELECT list_sort(list_distinct([code FOR code IN string_split(mocodes, ' ') IF code <> ''])) AS basket,
           count(*) AS weight
    FROM raw_incidents WHERE trim(mocodes, ' ') <> '' GROUP BY ALL),
total AS (SELECT sum(weight) AS n FROM baskets),
frequent(members, crime_count) AS (
    SELECT []::VARCHAR[], 0::BIGINT
    UNION ALL
    SELECT list_append(members, code), sum(weight)::BIGINT
    FROM (SELECT members, weight, unnest(basket) AS code
          FROM frequent JOIN baskets ON list_has_all(basket, members) WHERE len(members) < 4)
    WHERE code > coalesce(members[-1], '')
    GROUP BY members, code HAVING 200 * sum(weight) >= (SELECT n FROM total))
SELECT array_to_string(members, ' ') AS codes, len(members)::INT AS set_size, crime_count, crime_count / n AS support
FROM frequent, total WHERE len(members) > 0
