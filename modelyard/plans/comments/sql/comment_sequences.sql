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
encoded AS (
    SELECT id, side, list(token_id::INT ORDER BY position) AS ids
    FROM tokens JOIN vocabulary USING (word) WHERE token_id < 30000 GROUP BY ALL
),
sequences AS (
    SELECT id, side, len(words)::INT AS n_words, coalesce(len(ids), 0)::INT AS n_ids,
        (list_resize([0], 200, 0) || coalesce(ids, []))[-200:] AS ids
    FROM split_texts LEFT JOIN encoded USING (id, side)
)
SELECT id AS comment_id, n_words, n_ids, ids FROM sequences
