"""DuckDB SQL reference implementations of selected corpus queries."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda first: array_to_string(words[first:first + 3], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)])
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces)
    ) AS runs (lang, words)
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), inside AS (
    SELECT lang, a AS longer,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS part
    FROM (SELECT *, unnest(range(2, len(words))) AS width FROM candidates)
), scored AS (
    SELECT cut.lang, array_to_string(cut.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           CAST(2000000 * CAST(a AS HUGEINT) // (head.f + tail.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS cut
    JOIN counts AS head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts AS tail ON tail.lang = cut.lang AND tail.words = cut.words[k + 1:]
    ANTI JOIN inside ON inside.lang = cut.lang AND part = cut.words AND 100 * longer >= 80 * a
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE len(words) = 1 GROUP BY lang)
    USING (lang)
QUALIFY rank <= 2000
"""
