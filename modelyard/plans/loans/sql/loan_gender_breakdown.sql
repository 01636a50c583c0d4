SELECT column_name, value_text, first_gender, count(*) AS n
FROM (SELECT *, nullif(string_split(borrower_genders, ',')[1], 'nan') AS first_gender FROM loans)
UNPIVOT (value_text FOR column_name IN (sector, repayment_interval))
WHERE first_gender IN ('male', 'female') OR (column_name = 'repayment_interval' AND first_gender IS NOT NULL)
GROUP BY ALL
