WITH vector_lines AS (
    SELECT line_no, string_split(regexp_replace(line_text, '\s+$', ''), ' ') AS fields FROM word_vector_lines
),
vectors AS (
    SELECT fields[1] AS word, max(line_no) AS line_no, arg_max(fields[2:], line_no)::FLOAT[] AS vector
    FROM vector_lines
    WHERE len(fields) = 301 AND fields[1] <> '' AND list_bool_and(
        list_transform(fields[2:], lambda x: regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    )
    GROUP BY ALL
)
SELECT * FROM vectors
