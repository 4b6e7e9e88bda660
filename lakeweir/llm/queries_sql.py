"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used in tests."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_REACHABILITY_CTE = """
    reached(node, other) AS (
        SELECT node, other FROM links
        UNION
        SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
    )
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
    sets AS (
        SELECT doc_id,
               list_distinct([words[i:i + 2] FOR i IN range(1, greatest(2, len(words) - 1)) IF words != []]) AS own
        FROM worded
    ),
    shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS node, b.doc_id AS other
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    {_REACHABILITY_CTE}
    SELECT doc_id, len(own) AS n_shingles,
           coalesce((SELECT min(other) FROM reached WHERE node = doc_id), doc_id) AS component_id
    FROM sets
"""

REPEATED_BYTES = """
    WITH listed AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents),
    bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM listed),
    windows AS (
        SELECT *, string_agg(byte, '') OVER (own ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
        FROM bytes WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ),
    starts AS (
        SELECT doc_id, byte, place, len(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
        FROM windows
    ),
    marked AS (
        SELECT *, bool_or(repeats) OVER (own ROWS 49 PRECEDING) AS gone,
               bool_or(repeats) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_gone
        FROM starts WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
           count(*) FILTER (gone AND follows_gone IS NOT TRUE) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
    WITH worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
               least(10, len(words)) AS width
        FROM benchmark
    ),
    windows AS (
        SELECT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM items WHERE width > 0
    ),
    runs AS (
        SELECT doc_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run,
               unnest(range(1, len(words) - width + 2)) AS place
        FROM worded, (SELECT DISTINCT width FROM windows)
    ),
    hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run))
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(word) > 0 AS contaminated
    FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

SIMILAR_EMBEDDINGS = f"""
    WITH RECURSIVE
    usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
    ),
    links AS (
        SELECT a.vec_id AS node, b.vec_id AS other FROM usable a, usable b
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
    ),
    {_REACHABILITY_CTE},
    grouped AS (
        SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links,
               least(vec_id, (SELECT min(other) FROM reached WHERE node = vec_id)) AS component_id
        FROM embeddings
    )
    SELECT *, vec_id = component_id AS kept FROM grouped
"""

REPEATED_PASSAGES = f"""
    WITH listed AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed),
    windows AS (
        SELECT *, if(count(*) OVER onward = 50, string_agg(word, ' ') OVER onward, NULL) AS passage
        FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ),
    starts AS (
        SELECT doc_id, word, place, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
        FROM windows
    ),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
