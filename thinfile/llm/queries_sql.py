"""Simple DuckDB SQL reference implementations of the corpus queries whose results are exactly defined."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_ASCII_LOWER_SQL} AS text FROM documents)),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS own
    FROM worded),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, len(own) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""

REPEATED_SPANS = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS position, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS opens
    FROM worded),
marked AS (SELECT *, opens IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY opens) AS repeats FROM positions),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

SITE_BOILERPLATE = r"""
WITH pages AS (
    SELECT doc_id, source, coalesce(lower(source), '') AS site, count(*) OVER (PARTITION BY site) AS site_pages,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents),
listed AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM pages),
bared AS (SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS bare FROM listed),
counted AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY site, bare) AS holders FROM bared),
judged AS (SELECT *, bare <> '' AND holders >= 5 AND holders / site_pages > 0.02 AS removed FROM counted)
SELECT doc_id, source, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '') AS text
FROM judged GROUP BY doc_id, source"""
