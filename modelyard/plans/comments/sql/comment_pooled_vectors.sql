WITH texts AS (
    SELECT is_test, comment_id AS id, 1 AS side, coalesce(comment_text, 'fillna') AS content FROM forum_comments
),
split_texts AS (
    SELECT *,
        list_filter(string_split_regex(lower(content), '[\t\n -&(-/:-@\[-`{-~]'), lambda word: word <> '') AS words
    FROM texts
),
tokens AS (
    SELECT is_test, id, side, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split_texts
),
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY n DESC, first_seen) AS token_id, n
    FROM (SELECT word, count(*) AS n, min([is_test::BIGINT, id, side, position]) AS first_seen
        FROM tokens GROUP BY word)
),
vector_lines AS (
    SELECT line_no, string_split(regexp_replace(line_text, '\s+$', ''), ' ') AS fields FROM word_vector_lines
),
vectors AS (
    SELECT fields[1] AS word, max(line_no) AS line_no, arg_max(fields[2:], line_no)::FLOAT[] AS vector
    FROM vector_lines
    WHERE len(fields) = 301 AND fields[1] <> '' AND list_bool_and(
        list_transform(fields[2:], lambda x: regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    )
    GROUP BY ALL
),
kept AS (
    SELECT id, side, word FROM tokens JOIN vocabulary USING (word)
    WHERE token_id < 30000
    QUALIFY row_number() OVER (PARTITION BY id, side ORDER BY position DESC) <= 200
),
entries AS (
    SELECT id, side, place, sum(x) / 200 AS mean,
        CASE WHEN count(*) < 200 THEN greatest(max(x), 0) ELSE max(x) END AS peak
    FROM (SELECT id, side, unnest(vector) AS x, generate_subscripts(vector, 1) AS place
        FROM kept JOIN vectors USING (word))
    GROUP BY ALL
),
lists AS (
    SELECT id, side, list(mean::FLOAT ORDER BY place) AS means, list(peak::FLOAT ORDER BY place) AS maxima
    FROM entries GROUP BY ALL
),
pools AS (
    SELECT id, side, coalesce(means, list_resize([0::FLOAT], 300, 0)) AS means,
        coalesce(maxima, list_resize([0::FLOAT], 300, 0)) AS maxima
    FROM texts LEFT JOIN lists USING (id, side)
)
SELECT id AS comment_id, coalesce(n_kept, 0)::INT AS n_kept, means || maxima AS pooled
FROM pools LEFT JOIN (SELECT id, count(*) AS n_kept FROM kept GROUP BY id) USING (id)
