WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
    FROM documents
), occurrences AS (
    SELECT document, lang, source,
        unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT document) >= 10
), origins AS (
    SELECT DISTINCT lang, source FROM texts
), weights AS (
    SELECT lang, source, term, uses, q,
        1 + 1000000000::HUGEINT * (coalesce(uses, 0) + 2)
            // sum(coalesce(uses, 0) + 2) OVER (PARTITION BY lang, source) AS p
    FROM origins
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), findings (lang, source, part, item, value) AS (
    SELECT one.lang, one.source, 'pair', other.source,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0)
    FROM origins one
    JOIN origins other ON other.lang = one.lang AND other.source <> one.source
    LEFT JOIN weights a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN weights b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY one.lang, one.source, other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM weights
    WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
