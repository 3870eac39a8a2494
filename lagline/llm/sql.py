"""DuckDB SQL equivalents of the corpus jobs, covering the parts of their output that SQL can express."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _lowered(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_TEXTS_SUBQUERY = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_LOWER_WORDS_SUBQUERY = f"(SELECT doc_id, regexp_extract_all({_lowered('text')}, {_WORD_PATTERN}) AS words FROM {_TEXTS_SUBQUERY})"
_HOST_EXPR = "regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)"

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES
        ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')),
    urls AS (
        SELECT row_number() OVER () AS n, page_id, {_lowered(_HOST_EXPR)} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT doc_id, unnest(list_distinct(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')))) AS shingle
        FROM {_LOWER_WORDS_SUBQUERY} WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
        WHERE 100 * common >= 85 * (x.n + y.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
    FROM {_TEXTS_SUBQUERY} WINDOW equal AS (PARTITION BY text)"""

ARCHIVE_INDEX = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(revisits, 'revisit', 'response') AS record_type, if(revisits, top, NULL) AS refers_to, NULL::TEXT AS error
    FROM (SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM top AS revisits
          FROM (SELECT page_id, coalesce(html, '') AS payload,
                    max(page_id) OVER (PARTITION BY coalesce(html, '')) AS top FROM pages))"""
