SELECT * FROM zip_income_report
