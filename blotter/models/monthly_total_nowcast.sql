WITH delays AS (
    SELECT area_name, day, date_diff('month', day, max(reported_day) OVER ()) AS age,
           date_diff('month', day, reported_day) AS delay
    FROM parsed_incidents WHERE reported_day >= day),
factors AS (
    SELECT step, count_if(delay <= step) / nullif(count_if(delay < step), 0) AS factor
    FROM delays JOIN (SELECT unnest(range(1, max(delay) + 1)) AS step FROM delays) ON age >= step GROUP BY step),
months AS (
    SELECT area_name, age, year(day)::INT AS year, month(day)::INT AS month,
           count_if(delay <= age)::BIGINT AS reported_total, count(*) AS final_total
    FROM delays WHERE age BETWEEN 0 AND 11 GROUP BY ALL)
SELECT area_name, year, month, reported_total,
       reported_total * coalesce((SELECT product(factor) FROM factors WHERE step > age), 1) AS expected_total,
       final_total
FROM months
