WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), occurrences AS (
    SELECT row, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term FROM occurrences GROUP BY lang, term HAVING count(DISTINCT row) >= 10
), vocabulary AS (
    SELECT lang, count(*) AS terms FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT s.lang, s.source, k.term, count(o.term)::HUGEINT AS n
    FROM sources s JOIN kept k ON k.lang = s.lang
    LEFT JOIN occurrences o ON o.lang = s.lang AND o.source = s.source AND o.term = k.term
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 2 * terms) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term)::HUGEINT + 2)
               // (sum(n) OVER (PARTITION BY lang)::HUGEINT + 2 * terms) AS q
    FROM counts JOIN vocabulary USING (lang)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
               FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source
               GROUP BY ALL) d
        ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
), special AS (
    SELECT lang, source, term AS item, (p - q) * (p - q) // (p + q) AS value FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank
FROM pairs
UNION ALL
SELECT lang, source, 'term', item, value::BIGINT,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank
FROM special
QUALIFY rank <= 10
