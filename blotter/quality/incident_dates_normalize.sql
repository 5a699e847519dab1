WITH forms AS (
    SELECT dr_no, date_occ, trim(date_occ, E' \t\r\n') AS text,
           if(day IS NOT NULL, try_cast(text[:19] AS TIMESTAMP), NULL) AS iso,
           if(regexp_full_match(text, '(?i)\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M') AND text NOT LIKE '%0000%',
              try_strptime(text, '%m/%d/%Y %I:%M:%S %p'), NULL) AS slash,
           if(regexp_full_match(text, '(?i)\d{4} [A-Z]{3} \d\d \d\d:\d\d:\d\d [AP]M') AND text NOT LIKE '0000%',
              try_strptime(text, '%Y %b %d %I:%M:%S %p'), NULL) AS named
    FROM parsed_incidents)
SELECT dr_no, date_occ,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN slash IS NOT NULL THEN 'slash' WHEN named IS NOT NULL THEN 'named'
            WHEN coalesce(text, '') = '' THEN 'missing' ELSE 'unreadable' END AS date_form,
       coalesce(iso, slash, named) AS occurred_at
FROM forms
