"""Brute-force DuckDB reference SQL for the corpus queries expressible in SQL; tests compare the results."""

_REACH = """
reach(node, label) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT links.other, reach.label FROM reach JOIN links ON links.one = reach.node AND reach.label < links.other
),
components AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= total
),
nodes AS (SELECT doc_id AS node, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN nodes a ON a.node = one JOIN nodes b ON b.node = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),{_REACH}
SELECT node AS doc_id, size AS n_shingles, component_id, node = component_id AS kept
FROM nodes JOIN components USING (node)
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS node FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
),{_REACH}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE one = node) AS n_links, component_id,
    node = component_id AS kept
FROM components
"""

DEDUPLICATED_LINES = """
WITH
split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
),
runs AS (
    SELECT doc_id, number, lead(number, 2) OVER text AS last,
        [content, lead(content, 1) OVER text, lead(content, 2) OVER text] AS run
    FROM filled
    WINDOW text AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last IS NOT NULL
),
later AS (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number, true AS gone FROM later),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(gone) AS n_removed
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0) AS n_removed FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
