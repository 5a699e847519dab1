SELECT dr_no, date_occ, time_occ, premis_desc, status_desc, lat, lon, NULL::BIGINT AS update_id
FROM raw_incidents ANTI JOIN last_changes USING (dr_no)
UNION ALL
SELECT dr_no, date_occ, time_occ, premis_desc, status_desc, lat, lon, update_id FROM last_changes WHERE op <> 'delete'
