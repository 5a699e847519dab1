SELECT (row_number() OVER (ORDER BY zip_code, median_income NULLS LAST))::INT AS row_no,
       *, count(*) OVER () AS total_zips
FROM zip_income_report
QUALIFY row_no <= 20
