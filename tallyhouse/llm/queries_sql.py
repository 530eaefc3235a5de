"""Simple DuckDB reference implementations of the `queries` that can be expressed in SQL."""

import string


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_TEXT = "ifnull(text, '')"
_LOWERCASE_WORDS = rf"regexp_extract_all({_ascii_lower(_TEXT)}, '[^\x20\x09-\x0D]+')"

NEAREST_VECTORS = """
WITH weights AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term,
        CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS weight
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, CAST(sum(q.weight * d.weight) AS BIGINT) AS score
    FROM weights q JOIN weights d ON q.term = d.term AND q.vec_id <> d.vec_id WHERE q.vec_id % 100 = 0 GROUP BY ALL)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, if(words = [], [], list_distinct(
        [array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))])) AS set
    FROM (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents)),
shingles AS (SELECT doc_id, len(set) AS size, unnest(set) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (SELECT doc_id, doc_id AS here FROM sets UNION SELECT doc_id, there FROM reached JOIN links USING (here))
SELECT doc_id, len(set) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(here) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

BOILERPLATE_REMOVAL = rf"""
WITH lines AS (
    SELECT *, regexp_replace({_ascii_lower("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents))),
keys AS (SELECT key, count(DISTINCT doc_id) AS holders, max(doc_id) AS keeper FROM lines GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(ifnull(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM (SELECT *, length(key) >= 20 AND holders >= 3 AND doc_id <> keeper AS dropped FROM lines JOIN keys USING (key))
GROUP BY doc_id
"""
