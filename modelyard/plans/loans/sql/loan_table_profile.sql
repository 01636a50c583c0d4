WITH names AS (
    SELECT [
        'loan_id', 'funded_amount', 'loan_amount', 'activity', 'sector', 'loan_use', 'country', 'currency',
        'posted_time', 'funded_time', 'term_in_months', 'lender_count', 'borrower_genders',
        'repayment_interval', 'loan_date'
    ] AS in_order
),
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loans) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, list_position((SELECT in_order FROM names), column_name) AS column_no,
    CASE
        WHEN column_name IN ('loan_id', 'lender_count') THEN 'integer'
        WHEN column_name IN ('funded_amount', 'loan_amount', 'term_in_months') THEN 'float'
        WHEN column_name IN ('posted_time', 'funded_time') THEN 'timestamp_ntz'
        WHEN column_name = 'loan_date' THEN 'date'
        ELSE 'text'
    END AS kind,
    count(cells.column_name) AS n_rows, count(x) AS n_filled, count(DISTINCT x) AS n_distinct,
    count(x) < count(cells.column_name) AS has_null
FROM (SELECT unnest(in_order) AS column_name FROM names) LEFT JOIN cells USING (column_name)
GROUP BY column_name
