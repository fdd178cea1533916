"""Reference DuckDB SQL for the deterministic corpus queries, using brute force on words rather than hashes."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Connected components over ``nodes(id)`` and ``links(id, other)``, which must list each edge in both directions.
_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other),
degrees AS (SELECT id, count(other) AS n_links FROM nodes LEFT JOIN links USING (id) GROUP BY id),
grouped AS (SELECT id, n_links, min(other) AS component_id FROM reach JOIN degrees USING (id) GROUP BY ALL)"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS place,
        unnest([list_aggr(words[i + 1 : i + 35], 'string_agg', ' ') FOR i IN range(len(words) - 34)]) AS passage
    FROM split),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS goes FROM repeated),
marked AS (
    SELECT *, lag(goes) OVER (PARTITION BY doc_id ORDER BY place) AS follows
    FROM placed LEFT JOIN covered USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256,
    count(goes) FILTER (follows IS NULL) AS n_spans
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS (SELECT doc_id AS id, {_WORDS_EXPR} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT id, unnest(
        [list_aggr(words[i + 1 : i + 5], 'string_agg', ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
nodes AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.id, other FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)),{_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, n_links FROM nodes JOIN grouped USING (id)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
pairs AS MATERIALIZED (
    SELECT a.id, b.id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id),
links AS (SELECT id, other FROM pairs WHERE cosine >= 0.98),{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM grouped"""
