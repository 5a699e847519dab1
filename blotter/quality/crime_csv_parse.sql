SELECT line_id,
       CASE WHEN fields IS NULL OR header IS NULL THEN 'broken' WHEN len(fields) < len(header) THEN 'short'
            WHEN len(fields) > len(header) THEN 'long' ELSE 'ok' END AS shape,
       nullif(fields[list_position(header, 'DR_NO')], '') AS dr_no,
       nullif(fields[list_position(header, 'DATE OCC')], '') AS date_occ,
       nullif(fields[list_position(header, 'TIME OCC')], '') AS time_occ,
       nullif(fields[list_position(header, 'PREMIS DESC')], '') AS premis_desc,
       nullif(fields[list_position(header, 'LAT')], '') AS lat,
       nullif(fields[list_position(header, 'LON')], '') AS lon
FROM split_lines
LEFT JOIN (SELECT file_name, [upper(f) FOR f IN fields] AS header FROM split_lines WHERE line_no = 1) USING (file_name)
WHERE line_no <> 1 AND line_text <> ''
