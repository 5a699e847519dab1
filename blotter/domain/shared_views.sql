-- Views that the plain SQL statements share. Each may use those above it.

CREATE VIEW raw_incidents AS
SELECT 'crime_archive' AS source, * FROM crime_archive
UNION ALL BY NAME
SELECT 'crime_recent' AS source, * FROM crime_recent;

CREATE VIEW readable_days AS
SELECT text, try_cast(trim(text, E' \t\r\n')[:10] AS DATE) AS day
FROM (SELECT unnest([date_occ, date_rptd]) FROM raw_incidents UNION SELECT date_occ FROM crime_updates) AS texts(text)
WHERE regexp_full_match(trim(text, E' \t\r\n'), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
  AND trim(text, E' \t\r\n') NOT LIKE '0000%';

CREATE VIEW readable_numbers AS
SELECT text, try_cast(trim(text, E' \t\r\n') AS DOUBLE) + 0 AS number
FROM (SELECT unnest([lat, lon]) FROM raw_incidents UNION SELECT unnest([x, y]) FROM police_stations) AS texts(text)
WHERE regexp_full_match(trim(text, E' \t\r\n'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(number);

CREATE VIEW parsed_incidents AS
SELECT i.* RENAME (lat AS lat_text, lon AS lon_text),
       occurred.day, reported.day AS reported_day, y.number AS lat, x.number AS lon,
       coalesce(abs(y.number) <= 90 AND abs(x.number) <= 180 AND (y.number <> 0 OR x.number <> 0), false) AS is_located,
       if(regexp_full_match(time_occ, '[ \t\r\n]*[+-]?\d+[ \t\r\n]*'), try_cast(time_occ AS INT), NULL) AS clock,
       if(clock BETWEEN 0 AND 2359 AND clock % 100 < 60, clock // 100 * 60 + clock % 100, NULL) AS minute,
       CASE WHEN clock BETWEEN 500 AND 1159 THEN 'Πρωί'
            WHEN clock BETWEEN 1200 AND 1659 THEN 'Απόγευμα'
            WHEN clock BETWEEN 1700 AND 2059 THEN 'Βράδυ'
            WHEN clock NOT BETWEEN 460 AND 2099 THEN 'Νύχτα' END AS period,
       premis_desc IS NOT DISTINCT FROM 'STREET' AS on_street,
       nullif(translate(regexp_replace(trim(address, ' '), ' +', ' ', 'g'),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS address_key
FROM raw_incidents AS i
LEFT JOIN readable_days AS occurred ON occurred.text = i.date_occ
LEFT JOIN readable_days AS reported ON reported.text = i.date_rptd
LEFT JOIN readable_numbers AS y ON y.text = i.lat
LEFT JOIN readable_numbers AS x ON x.text = i.lon;

CREATE VIEW incident_locations AS
SELECT lat, lon, count(*) AS crime_count FROM parsed_incidents WHERE is_located GROUP BY ALL;

CREATE VIEW nodes_within_half_mile AS
SELECT * FROM (
    SELECT lat, lon, crime_count, node_y::INT AS node_y, ((column_no + 108000) % 72000 - 36000)::INT AS node_x,
           2 * 3958.8 * asin(sqrt(least(1, sin(radians(node_y / 200 - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(node_y / 200)) * sin(radians(node_x / 200 - lon) / 2) ** 2))) AS miles
    FROM (SELECT *, unnest(range((lon * 200)::INT - reach, (lon * 200)::INT + reach)) AS column_no
          FROM (SELECT *, unnest(range((lat * 200)::INT - 3, (lat * 200)::INT + 4)) AS node_y,
                       least(36000, 5 / cos(radians(lat)))::INT AS reach
                FROM incident_locations)))
WHERE abs(node_y) <= 18000 AND miles <= 0.5;

CREATE VIEW street_share_report AS
SELECT period, ((200000 * count_if(on_street) + count(*)) // (2 * count(*))) / 1000 AS street_pct,
       count(*) AS total_crimes, count_if(on_street)::BIGINT AS street_crimes
FROM parsed_incidents WHERE period IS NOT NULL GROUP BY period;

CREATE VIEW top_months_report AS
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month DESC))::INT AS ranking
FROM (SELECT year(day)::INT AS year, month(day)::INT AS month, count(*) AS crime_total
      FROM parsed_incidents WHERE day IS NOT NULL GROUP BY ALL)
QUALIFY ranking <= 3;

CREATE VIEW station_sites AS
SELECT division, lat.number AS site_lat, lon.number AS site_lon
FROM police_stations JOIN readable_numbers AS lat ON lat.text = y JOIN readable_numbers AS lon ON lon.text = x;

CREATE VIEW point_distances AS
SELECT lat, lon, division,
       min(2 * 3958.8 * asin(sqrt(least(1, abs(sin(radians(site_lat - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(site_lon - lon) / 2) ** 2))))) AS distance_miles
FROM (SELECT DISTINCT lat, lon FROM parsed_incidents WHERE lat IS NOT NULL AND lon IS NOT NULL), station_sites
GROUP BY ALL;

CREATE VIEW ranked_divisions AS
SELECT *, (row_number() OVER (PARTITION BY lat, lon ORDER BY distance_miles, division))::INT AS ranking
FROM point_distances JOIN incident_locations USING (lat, lon) WHERE division IS NOT NULL;

CREATE VIEW served_incidents AS
SELECT i.*, division, distance_miles
FROM parsed_incidents AS i JOIN ranked_divisions USING (lat, lon) WHERE ranking = 1;

CREATE VIEW nearest_per_number AS
SELECT nullif(dr_no, '') AS crime_id, nullif(d.division, '') AS division, distance_miles
FROM parsed_incidents JOIN point_distances AS d USING (lat, lon)
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY distance_miles, nullif(d.division, '') NULLS LAST) = 1;

CREATE VIEW nearest_station_report AS
SELECT division, count(*) AS crime_count, round(avg(distance_miles), 3) AS average_distance
FROM nearest_per_number GROUP BY division;

CREATE VIEW clean_incomes AS
SELECT regexp_replace(zip_code, '[^0-9]', '', 'g') AS zip_code,
       nullif(try_cast(regexp_replace(estimated_median_income, '[^0-9.]', '', 'g') AS DOUBLE), 'inf') AS median_income
FROM zip_income WHERE regexp_matches(zip_code, '[0-9]');

CREATE VIEW mean_incomes AS
SELECT zip_code, avg(median_income) AS median_income FROM clean_incomes GROUP BY zip_code;

CREATE VIEW flat_blocks AS
SELECT feature_id, properties.ctcb20 AS code, properties.zcta20 AS zip_code, properties.comm AS community,
       properties.city AS city, properties.pop20 AS pop20, greatest(properties.pop20, 0) AS population,
       greatest(properties.housing20, 0) AS homes, geometry.coordinates AS polygons
FROM census_blocks;

CREATE VIEW zip_income_report AS
SELECT zip_code, population_2020, median_income,
       round(round(100 * median_income / population_2020, 8)) / 100 AS per_capita_income_2020_2021
FROM (SELECT zip_code, sum(pop20)::BIGINT AS population_2020 FROM flat_blocks GROUP BY zip_code)
JOIN clean_incomes USING (zip_code) WHERE population_2020 > 0;

CREATE VIEW block_edges AS
SELECT feature_id, polygon_no, ring_no, start[1] AS x1, start[2] AS y1, finish[1] AS x2, finish[2] AS y2,
       point_no = len(ring) AS closes_ring
FROM (SELECT *, unnest(ring) AS start, unnest(ring[2:] || ring[:1]) AS finish, generate_subscripts(ring, 1) AS point_no
      FROM (SELECT feature_id, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
            FROM (SELECT feature_id, unnest(polygons) AS polygon, generate_subscripts(polygons, 1) AS polygon_no
                  FROM flat_blocks)));

CREATE VIEW block_boxes AS
SELECT feature_id, min(y1) AS south, max(y1) AS north, min(x1) AS west, max(x1) AS east,
       (south + north) / 2 AS centre_lat, (west + east) / 2 AS centre_lon
FROM block_edges GROUP BY feature_id;

-- The side of an edge that a point lies on is worked out exactly, in billionths of a degree.
CREATE VIEW covering_blocks AS
WITH points AS (SELECT lat, lon FROM incident_locations UNION SELECT site_lat, site_lon FROM station_sites),
sides AS (
    SELECT *, ((x2 - x1) * 1e9)::HUGEINT * ((lat - y1) * 1e9)::HUGEINT
            - ((y2 - y1) * 1e9)::HUGEINT * ((lon - x1) * 1e9)::HUGEINT AS side
    FROM points JOIN block_boxes ON lat BETWEEN south AND north AND lon BETWEEN west AND east
    JOIN block_edges USING (feature_id)),
ring_tests AS (
    SELECT lat, lon, feature_id, polygon_no, ring_no,
           bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                            AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
           count_if((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside
    FROM sides GROUP BY ALL)
SELECT DISTINCT lat, lon, feature_id FROM ring_tests
GROUP BY lat, lon, feature_id, polygon_no HAVING bool_and(on_edge OR inside = (ring_no = 1));

CREATE VIEW placed_incidents AS
SELECT i.*, feature_id, zip_code, community
FROM parsed_incidents AS i
LEFT JOIN (SELECT lat, lon, min(feature_id) AS feature_id FROM covering_blocks GROUP BY ALL) USING (lat, lon)
LEFT JOIN flat_blocks USING (feature_id)
WHERE is_located;

CREATE VIEW zip_totals AS
SELECT zip_code, population, median_income,
       coalesce(total_crimes, 0) AS total_crimes, coalesce(street_crimes, 0) AS street_crimes
FROM (SELECT zip_code, sum(population)::BIGINT AS population FROM flat_blocks WHERE zip_code IS NOT NULL GROUP BY ALL)
LEFT JOIN mean_incomes USING (zip_code)
LEFT JOIN (SELECT zip_code, count(*) AS total_crimes, count_if(on_street)::BIGINT AS street_crimes
           FROM placed_incidents GROUP BY ALL) USING (zip_code);

CREATE VIEW block_neighbours AS
WITH block_segments AS (
    SELECT DISTINCT feature_id, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM block_edges WHERE (x1 <> x2 OR y1 <> y2) AND NOT closes_ring)
SELECT a.feature_id, b.feature_id AS neighbour_id, count(*) AS shared_segments,
       sum(2 * 3958.8 * asin(sqrt(sin(radians(q[2] - p[2]) / 2) ** 2
           + cos(radians(p[2])) * cos(radians(q[2])) * sin(radians(q[1] - p[1]) / 2) ** 2))) AS border_miles
FROM block_segments AS a JOIN block_segments AS b USING (p, q)
WHERE a.feature_id <> b.feature_id GROUP BY ALL;

CREATE VIEW distinct_changes AS
SELECT DISTINCT * FROM crime_updates;

CREATE VIEW last_changes AS
SELECT *, count(*) OVER (PARTITION BY dr_no) AS change_count FROM distinct_changes
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1;

CREATE VIEW census_features AS
SELECT file_id, generate_subscripts(listed, 1)::INT AS feature_no, unnest(listed) AS feature
FROM (SELECT file_id, json_extract(if(json_valid(geojson), geojson, NULL), '$.features[*]') AS listed
      FROM census_files);

CREATE VIEW typed_features AS
SELECT file_id, feature_no, texts[1] AS ctcb20, texts[2] AS zcta20, counts[1] AS pop20, counts[2] AS housing20,
       texts[3] AS comm, texts[4] AS city, texts[5] AS geometry_type
FROM (SELECT file_id, feature_no,
             [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(feature,
                 ['$.properties.CTCB20', '$.properties.ZCTA20', '$.properties.COMM', '$.properties.CITY',
                  '$.geometry.type'])] AS texts,
             [if(regexp_full_match(v ->> '$', '-?\d+'), try_cast(v ->> '$' AS BIGINT), NULL)
                 FOR v IN json_extract(feature, ['$.properties.POP20', '$.properties.HOUSING20'])] AS counts
      FROM census_features);

CREATE VIEW split_lines AS
SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS body,
       if(body <> '' AND regexp_full_match(',' || body, '(,("([^"]|"")*"|[^",]*))*'),
          [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
              FOR f IN regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^",]*)', 1)], NULL) AS fields
FROM crime_csv_lines;
