SELECT a.dr_no, min(b.dr_no) AS first_dr_no
FROM parsed_incidents AS a JOIN parsed_incidents AS b USING (day, crm_cd, lat, lon)
WHERE a.is_located AND abs(a.minute - b.minute) <= 30 AND b.dr_no < a.dr_no
GROUP BY a.dr_no
