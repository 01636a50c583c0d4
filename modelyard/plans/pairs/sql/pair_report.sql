WITH texts AS (
    SELECT coalesce(question, 'null') AS content
    FROM (SELECT unnest([question1, question2]) AS question FROM question_pairs WHERE NOT is_test)
),
lengths AS (
    SELECT 'characters' AS unit, length(content) AS size FROM texts
    UNION ALL
    SELECT 'words', len(list_filter(string_split_regex(content, '[\t\n -&(-/:-@\[-`{-~]'), lambda word: word <> ''))
    FROM texts
),
hits AS (
    SELECT unit, least(size // 10 * 10, 390) AS bin_start, count(*) AS n
    FROM lengths WHERE size <= 400 GROUP BY ALL
),
bins AS (SELECT unnest(['characters', 'words']) AS unit, range::INT AS bin_start FROM range(0, 400, 10))
SELECT unit, bins.bin_start, coalesce(n, 0) AS n FROM bins LEFT JOIN hits USING (unit, bin_start)
