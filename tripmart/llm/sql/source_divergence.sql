WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
sources AS (SELECT DISTINCT lang, source FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
lang_shares AS (SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept),
counts AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts),
items AS (
    SELECT one.lang, one.source, 'pair' AS part, two.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS two ON two.lang = one.lang AND two.source != one.source
    LEFT JOIN shares AS a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares AS b ON b.lang = two.lang AND b.source = two.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN lang_shares USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
