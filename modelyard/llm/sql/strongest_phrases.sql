-- Each language's 2,000 most cohesive phrases of two or three words that no longer phrase absorbs.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
        FROM pieces, range(1, 4) AS sizes(size)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM candidates),
scored AS (
    SELECT
        cuts.lang, cuts.words, cuts.f AS a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * cuts.f * cuts.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
inner_pairs AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored
    ANTI JOIN inner_pairs ON inner_pairs.lang = scored.lang AND inner_pairs.words = scored.words AND 100 * f >= 50 * a
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM standing JOIN totals USING (lang)
QUALIFY rank <= 2000
