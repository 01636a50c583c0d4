WITH genders AS (
    SELECT nullif(string_split(borrower_genders, ',')[1], 'nan') AS first_gender, count(*) AS n,
        avg(loan_amount) AS mean_amount
    FROM loans GROUP BY ALL
)
SELECT first_gender, n, round_even(100 * n / (SELECT count(*) FROM loans), 0)::INT AS percent_of_rows, mean_amount,
    (row_number() OVER (ORDER BY mean_amount DESC, first_gender))::INT AS place
FROM genders
WHERE first_gender IS NOT NULL
