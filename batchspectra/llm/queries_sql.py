"""Simple DuckDB SQL reference implementations of selected queries, used by the tests."""

from string import ascii_lowercase, ascii_uppercase

from batchspectra.llm.queries import URL_RULES


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _split_words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


_DOCUMENTS = """(
    SELECT doc_id, max(text) AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id)"""
_PLACED = "(SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)"

URL_FILTER = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY page_id, length(rule) DESC
"""

SUBSTRING_DEDUP = f"""
WITH docs AS (SELECT doc_id, {_split_words_sql("text")} AS words FROM {_DOCUMENTS}),
windows AS (
    SELECT doc_id, place, word,
           if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS content
    FROM {_PLACED}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (FROM judged
          QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

JACCARD_JOIN = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_split_words_sql(_ascii_lower_sql("text"))} AS words FROM {_DOCUMENTS}),
windows AS (
    SELECT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM {_PLACED}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER ahead = 3),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list(shingle)) AS shingles
    FROM docs LEFT JOIN windows USING (doc_id) GROUP BY doc_id),
held AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.n + b.n AS is_equal
    FROM held a JOIN held b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other_id) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links l WHERE l.doc_id = s.doc_id AND is_equal), doc_id)
           AS representative_id
FROM sets s
"""
