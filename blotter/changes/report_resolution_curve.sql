WITH timed AS (SELECT *, floor(epoch(changed_at)) AS moment FROM crime_updates),
reports AS (
    SELECT min(moment) FILTER (op = 'insert' AND status_desc = 'OPEN') AS filed,
           min(moment) FILTER (op <> 'delete' AND status_desc <> 'OPEN') AS settled,
           least(settled, min(moment) FILTER (op = 'delete'), (SELECT max(moment) FROM timed)) AS ended
    FROM timed GROUP BY dr_no),
spans AS (
    SELECT floor((ended - filed) / 86400)::INT AS span, settled = ended AS solved
    FROM reports WHERE ended >= filed),
steps AS (
    SELECT days, count(*) AS at_risk, count(*) FILTER (solved AND span = days) AS resolved
    FROM (SELECT DISTINCT span AS days FROM spans) JOIN spans ON span >= days GROUP BY days)
SELECT *, product(1 - resolved / at_risk) OVER (ORDER BY days) AS still_open FROM steps
