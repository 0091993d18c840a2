"""DuckDB SQL equivalents of selected corpus queries, run against the same tables."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER equal > 1 AS revisit, first(page_id) OVER equal AS original
    FROM payloads
    WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, original, NULL) AS refers_to
FROM ranked
"""

STRONGEST_COLLOCATIONS = r"""
WITH RECURSIVE pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, range(1, 6) AS widths(width)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, width, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences GROUP BY lang, width, phrase HAVING count(*) >= 100
), steps AS MATERIALIZED (
    SELECT node.lang, entering.phrase AS earlier, leaving.phrase
    FROM frequent node
    JOIN frequent entering ON entering.lang = node.lang AND entering.a = node.a AND entering.words[2:] = node.words
    JOIN frequent leaving ON leaving.lang = node.lang AND leaving.a = node.a AND leaving.words[:-2] = node.words
    WHERE node.width = 4
), paths AS (
    SELECT lang, phrase, phrase AS head FROM frequent ANTI JOIN steps USING (lang, phrase)
    UNION ALL
    SELECT steps.lang, steps.phrase, head FROM paths JOIN steps ON steps.lang = paths.lang AND earlier = paths.phrase
), passages AS (
    SELECT lang, phrase, count(*) OVER (PARTITION BY lang, head) AS edges FROM paths
), cuts AS (
    SELECT *, unnest(range(1, width)) AS k
    FROM frequent c
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = c.lang AND longer.width > c.width AND longer.a >= c.a
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), weakest AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r, n,
           (1000::HUGEINT * c.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score,
           (c.width + edges - 1)::INTEGER AS passage_words
    FROM cuts c
    JOIN totals USING (lang)
    JOIN passages USING (lang, phrase)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
       phrase, a, l, r, n, score, passage_words
FROM weakest
QUALIFY rank <= 2000
"""
