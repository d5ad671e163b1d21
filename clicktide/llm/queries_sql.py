"""Brute-force DuckDB SQL reference implementations of some corpus queries, for small tables."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

_CLASSES_SQL = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
    ),
    classes AS (
        SELECT id, min(other) AS class_id,
            (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
        FROM reached GROUP BY id
    )
"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM nodes
        WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.98
    ),
    {_CLASSES_SQL}
    SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes
"""

SIMILAR_DOCUMENTS = f"""
    WITH RECURSIVE nodes AS (SELECT doc_id AS id, text, {_WORDS_EXPR} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT id, if(words = [], text, array_to_string(words[i:i + 4], ' ')) AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS i FROM nodes)
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
        WHERE a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    {_CLASSES_SQL}
    SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes
"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS size
        FROM benchmark WHERE item_id IS NOT NULL
    ),
    windows AS (
        SELECT item_id, size, array_to_string(words[i:i + size - 1], ' ') AS phrase
        FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS i FROM items)
        WHERE size > 0
    ),
    stretches AS (
        SELECT doc_id, i, array_to_string(words[i:i + size - 1], ' ') AS phrase
        FROM (
            SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS i
            FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
        )
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(i, i + size)) AS place
        FROM stretches JOIN windows USING (phrase)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
