SELECT dr_no, count(*) FILTER (source = 'crime_archive') AS archive_rows,
       count(*) FILTER (source = 'crime_recent') AS recent_rows,
       count(DISTINCT [date_occ, time_occ, premis_desc, lat, lon]) AS versions,
       concat_ws(',',
                 if(count(DISTINCT [date_occ]) > 1, 'date_occ', NULL),
                 if(count(DISTINCT [time_occ]) > 1, 'time_occ', NULL),
                 if(count(DISTINCT [premis_desc]) > 1, 'premis_desc', NULL),
                 if(count(DISTINCT [lat]) > 1, 'lat', NULL),
                 if(count(DISTINCT [lon]) > 1, 'lon', NULL)) AS differing_columns
FROM raw_incidents WHERE dr_no IS NOT NULL
GROUP BY dr_no HAVING count(*) > 1
