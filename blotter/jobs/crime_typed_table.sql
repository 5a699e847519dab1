SELECT dr_no, day AS occurred_on, year(day)::INT AS year, clock AS time_occ, period, premis_desc, lat, lon
FROM parsed_incidents WHERE day IS NOT NULL
