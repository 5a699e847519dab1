SELECT year, crm_cd, len(delays) AS crime_total,
       delays[(50 * len(delays) + 99) // 100] AS median_days,
       delays[(90 * len(delays) + 99) // 100] AS p90_days,
       delays[(99 * len(delays) + 99) // 100] AS p99_days, later_month_count
FROM (SELECT year(day)::INT AS year, crm_cd, list_sort(list((reported_day - day)::INT)) AS delays,
             count(*) FILTER (date_trunc('month', reported_day) > day) AS later_month_count
      FROM parsed_incidents WHERE reported_day >= day GROUP BY ALL)
