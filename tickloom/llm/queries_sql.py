"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(size: int) -> str:
    """Build SQL for the space-joined n-grams of ``words``. A non-empty list shorter than ``size`` yields one n-gram."""
    starts = f"range(1, IF(len(words) = 0, 1, greatest(len(words) - {size}, 0) + 2))"
    return f"[array_to_string(words[i : i + {size - 1}], ' ') FOR i IN {starts}]"


DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE
    sets AS (
        SELECT doc_id, list_distinct({_ngrams_sql(3)}) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents)
    ),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
    WITH
    docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
    windows AS (
        SELECT item_id, least(len(words), 13) AS size, unnest({_ngrams_sql(13)}) AS phrase
        FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark)
    ),
    phrases AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (phrase)
    )
    SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

ARCHIVE_RECORDS = """
    SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
        IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
            IF(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
        FROM pages
    )
"""

SUBSTRING_DEDUP = f"""
    WITH
    docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
            unnest(IF(len(words) >= 35, {_ngrams_sql(35)}, [])) AS passage
        FROM docs
    ),
    judged AS (
        SELECT doc_id, place, word,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
        FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM placed)
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
