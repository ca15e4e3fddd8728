"""Brute-force DuckDB SQL reference implementations of the corpus queries, over views named after the tables."""

# The text statistics from ``quality_rules``, without the calibrated filter decision.
TEXT_SIGNALS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] AS spelled
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# The license name columns from ``license_scan``.
LICENSE_NAMES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public' AND lead(word, 2) OVER onwards = 'license'
            THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
)
SELECT split.doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN placed ON split.doc_id = placed.doc_id AND label IS NOT NULL
GROUP BY split.doc_id
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 0
), sets AS (
    SELECT doc_id, list_sort(list_distinct(list(shingle))) AS shingles
    FROM split LEFT JOIN runs USING (doc_id) GROUP BY doc_id
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS representative_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, list_transform(embedding::DOUBLE[], lambda x: coalesce(x, 0)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id != other.vec_id AND CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98 END
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, partner FROM reachable JOIN links ON reached = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
"""
