WITH numbered AS (
    SELECT pair_id, row_number() OVER (ORDER BY pair_id) - 1 AS row_no, 9 * count(*) OVER () // 10 AS n_fit
    FROM question_pairs
    WHERE NOT is_test
)
SELECT pair_id, row_no, CASE WHEN row_no < n_fit THEN 'fit' ELSE 'valid' END AS split,
    CASE WHEN row_no < n_fit - n_fit % 32 THEN row_no // 32 END AS batch_no
FROM numbered
