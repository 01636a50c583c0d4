WITH texts AS (
    SELECT is_test, pair_id AS id, 1 AS side, coalesce(question1, 'null') AS content FROM question_pairs
    UNION ALL SELECT is_test, pair_id, 2, coalesce(question2, 'null') FROM question_pairs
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
)
SELECT * FROM vocabulary
