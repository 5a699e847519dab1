SELECT period, (row_number() OVER (PARTITION BY period ORDER BY crime_count DESC, premis_desc))::INT AS ranking,
       premis_desc, crime_count, share_pct
FROM (SELECT period, premis_desc, count(*) AS crime_count,
             100 * count(*) / sum(count(*)) OVER (PARTITION BY period) AS share_pct
      FROM parsed_incidents WHERE period IS NOT NULL GROUP BY period, premis_desc)
WHERE premis_desc IS NOT NULL
QUALIFY ranking <= 5
