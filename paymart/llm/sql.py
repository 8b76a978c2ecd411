"""DuckDB reference queries for the corpus query results that can be expressed in plain SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_windows_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key}, place, string_agg(word, ' ') OVER ahead AS content
    FROM (
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, {_WORDS_SQL} AS words FROM {table})
    )
    WINDOW ahead AS (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
    """


REPEATED_WORDS = f"""
WITH repeats AS (
    SELECT doc_id, place FROM ({_build_windows_sql("documents", "doc_id")})
    QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id
),
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUOTING_DOCUMENTS = f"""
SELECT DISTINCT doc_id
FROM ({_build_windows_sql("documents", "doc_id")})
SEMI JOIN ({_build_windows_sql("benchmark", "item_id")}) USING (content)
"""

# DuckDB has no CRC-32, so it is computed bit by bit, with the reversed polynomial 0xEDB88320.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
        FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next)),
    4294967295
))"""

# A space serves as the end-of-text token, since no word can contain one.
UNIGRAM_SCORES = f"""
WITH lowered AS (
    SELECT doc_id, {_CRC32_OF_ID} % 7 = 2 AS held_out,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT train_tokens FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT train_tokens + kinds + 1 FROM totals)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
        payload_bytes >= 1000 AND page_id < latest AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, latest, NULL) AS refers_to
FROM payloads
"""
