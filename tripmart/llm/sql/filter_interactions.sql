WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS filter
    FROM orders, generate_series(1, 5) AS numbers(step)
    WHERE length(filter_order) = 5
),
docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM docs LEFT JOIN labels USING (doc_id)
),
fates AS (
    SELECT *, contains(failed, filter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, steps
)
SELECT part, filter_order, step,
    count(*) FILTER (arrives AND NOT fails) AS kept,
    count(*) FILTER (arrives AND fails) AS removed,
    count(*) FILTER (fails AND NOT arrives) AS redundant,
    count(*) FILTER (failed = filter) AS unique_fails,
    count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
    count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley,
    filter
FROM fates
GROUP BY part, filter_order, step, filter
