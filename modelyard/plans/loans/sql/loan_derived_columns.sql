SELECT loan_id,
    ln(CASE WHEN loan_amount > 0 THEN loan_amount END) AS loan_amount_log,
    ln(CASE WHEN funded_amount > 0 THEN funded_amount END) AS funded_amount_log,
    ln(CASE WHEN lender_count > -1 THEN lender_count + 1 END) AS lender_count_log,
    loan_amount / nullif(funded_amount, 0) AS diff_fund,
    CASE country
        WHEN 'The Democratic Republic of the Congo' THEN 'Republic of Congo'
        WHEN 'Saint Vincent and Grenadines' THEN 'S Vinc e Grenadi'
        ELSE country
    END AS country,
    nullif(string_split(borrower_genders, ',')[1], 'nan') AS first_gender,
    strftime(loan_date, '%Y-%m') AS loan_month, strftime(loan_date, '%Y') AS loan_year,
    strftime(posted_time, '%Y-%m') AS posted_month, strftime(posted_time, '%Y') AS posted_year,
    strftime(funded_time, '%Y-%m') AS funded_month, strftime(funded_time, '%Y') AS funded_year
FROM loans
