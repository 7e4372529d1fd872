"""Brute-force DuckDB SQL reference implementations of selected reports."""

import string
import zlib

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORDS_SQL = rf"regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+')"


def crc32_sql(expr: str) -> str:
    """Return SQL for the CRC-32 of a string expression's UTF-8 bytes; DuckDB has no built-in."""
    table = [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)]
    return f"""xor(list_reduce(
        list_transform(regexp_extract_all(hex({expr}), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: xor({table}[1 + (xor(crc, byte) & 255)], crc >> 8),
        4294967295
    ), 4294967295)"""


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 1, least(len(words), 1))),
            lambda n: array_to_string(words[n + 1 : n + 2], ' ')
        )) AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents WHERE text IS NOT NULL)
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other) AS component_id,
        min(other) = doc_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id
"""

SIMILAR_LINES_SQL = f"""
    WITH lines AS (
        SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS text
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ), ranked AS (
        SELECT *, list_distinct({_WORDS_SQL}) AS words,
            row_number() OVER (ORDER BY doc_id, line_no) AS place
        FROM lines
    ), tokens AS (
        SELECT place, len(words) AS size, unnest(words) AS token FROM ranked
    ), matched AS (
        SELECT a.place
        FROM tokens a JOIN tokens b USING (token)
        WHERE b.place < a.place AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.place, b.place, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), judged AS (
        SELECT doc_id, line_no, text, place IN (SELECT place FROM matched) AS removed FROM ranked
    )
    SELECT doc_id, count(line_no) AS n_lines, count(*) FILTER (removed) AS n_removed,
        coalesce(string_agg(line_no, ',' ORDER BY line_no) FILTER (removed), '') AS removed_lines,
        coalesce(
            string_agg(judged.text, chr(10) ORDER BY line_no) FILTER (NOT removed),
            if(count(line_no) > 0, '', NULL)
        ) AS text
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
    WITH rules (verdict, host, path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
            ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ), located AS (
        SELECT page_id,
            translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, located.host, located.path, rules.host || rules.path AS rule,
        coalesce(verdict, 'allow') AS verdict
    FROM located LEFT JOIN rules
        ON ends_with('.' || located.host, '.' || rules.host)
        AND starts_with(located.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

IMPORTANCE_SAMPLE_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, is_target, regexp_extract_all(
            translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM (
            SELECT doc_id, text, false AS is_target FROM documents
            UNION ALL SELECT NULL, text, true FROM benchmark
        )
    ), spelt AS (
        SELECT doc_id, is_target, unnest(list_transform(
            range(len(words) - width + 1), lambda n: array_to_string(words[n + 1 : n + width], ' ')
        )) AS feature
        FROM texts, range(1, 4) widths(width)
    ), features AS MATERIALIZED (
        SELECT doc_id, is_target, {crc32_sql("feature")} % 10000 AS bucket FROM spelt
    ), counts AS (
        SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
        FROM features
        GROUP BY bucket
    ), gains AS (
        SELECT bucket, floor(1000 * ln(
            (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
        ))::BIGINT AS gain
        FROM counts
    ), weights AS (
        SELECT doc_id, count(*) AS n_features, sum(gain)::BIGINT AS weight
        FROM features JOIN gains USING (bucket)
        GROUP BY doc_id
    ), scored AS (
        SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight,
            coalesce(weight, 0) + floor(-1000 * ln(-ln(
                (('0x' || sha256('42:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
            )))::BIGINT AS score,
            coalesce(len(words), 0) AS n_words
        FROM texts LEFT JOIN weights USING (doc_id)
        WHERE NOT is_target
    ), placed AS (
        SELECT *, row_number() OVER (ORDER BY n_words < 20, score DESC, doc_id) AS place,
            5 * count_if(n_words >= 20) OVER () // 100 AS n_drawn
        FROM scored
    )
    SELECT doc_id, n_features, weight, score, if(place <= n_drawn, place, NULL) AS rank, n_words
    FROM placed
"""
