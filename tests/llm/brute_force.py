"""Brute-force reference implementations of the operators, in plain, unoptimized Python."""

import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_by_id(
    rows: list[dict], key: str = "doc_id", content_column: str = "text"
) -> dict[int, dict]:
    """Return the row with the greatest ``content_column`` value for each id, ordered by id."""
    valid_rows = (row for row in rows if row[key] is not None)
    sorted_rows = sorted(
        valid_rows,
        key=lambda row: (
            row[key],
            row[content_column] is not None,
            row[content_column],
        ),
    )
    return {row[key]: row for row in sorted_rows}


def texts_by_id(rows: list[dict]) -> dict[int, str]:
    return {
        doc_id: row["text"] or "" for doc_id, row in deduplicate_by_id(rows).items()
    }


def windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def repeated_window_mask(items, size: int, is_repeated) -> list[bool]:
    mask = [False] * len(items)
    for start, window in enumerate(windows(items, size)):
        if is_repeated(window):
            mask[start : start + size] = [True] * size
    return mask


def remove_repeated_passages(
    texts: dict[int, str], k: int = 13
) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens = tuple(words(text))
        deduped[doc_id] = [
            w
            for w, is_repeated in zip(
                tokens, repeated_window_mask(tokens, k, seen.__contains__)
            )
            if not is_repeated
        ]
        seen.update(windows(tokens, k))
    return deduped


def passage_digests(texts: dict[int, str]) -> list[tuple]:
    word_counts = {doc_id: len(words(text)) for doc_id, text in texts.items()}
    return [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(deduped),
            digest(" ".join(deduped).encode()),
        )
        for doc_id, deduped in remove_repeated_passages(texts).items()
    ]


def byte_digests(texts: dict[int, str], length: int = 200) -> list[tuple]:
    counts = Counter(
        window for text in texts.values() for window in windows(text.encode(), length)
    )
    rows = []
    for doc_id, text in sorted(texts.items()):
        mask = repeated_window_mask(
            text.encode(), length, lambda window: counts[window] > 1
        )
        deduped = bytes(
            byte for byte, is_repeated in zip(text.encode(), mask) if not is_repeated
        )
        n_spans = sum(is_repeated for is_repeated, _ in groupby(mask))
        rows.append((doc_id, len(mask), sum(mask), n_spans, digest(deduped)))
    return rows


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def shingle_sets(texts: dict[int, str], size: int) -> dict[int, frozenset]:
    tokens_by_id = {
        doc_id: tuple(words(text.encode().lower().decode()))
        for doc_id, text in sorted(texts.items())
    }
    return {
        doc_id: frozenset(windows(tokens, size) or [tokens] * bool(tokens))
        for doc_id, tokens in tokens_by_id.items()
    }


def links(shingles_by_id: dict[int, frozenset], threshold: str) -> list[tuple]:
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingles_by_id.items() if shingles],
        2,
    )
    overlaps = (
        (a, b, len(x & y), len(x) + len(y) - len(x & y)) for (a, x), (b, y) in pairs
    )
    min_similarity = Fraction(threshold)
    return [
        edge for edge in overlaps if edge[2] and edge[2] >= min_similarity * edge[3]
    ]


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def classes(
    texts: dict[int, str], size: int = 3, threshold: str = "0.9"
) -> list[tuple]:
    shingles_by_id = shingle_sets(texts, size)
    component_ids = components(shingles_by_id, links(shingles_by_id, threshold))
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingles_by_id.items())
        if shingles
    }
    return [
        (
            doc_id,
            len(shingles),
            component_ids[doc_id],
            canonical_ids.get(shingles, doc_id),
        )
        for doc_id, shingles in shingles_by_id.items()
    ]


def base_statistics(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 5))
    n_repeated = sum(repeated_window_mask(tokens, 5, lambda window: counts[window] > 1))
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def targets(
    sizes: dict, weights: dict, fraction: float = 1.0, max_copies: int = 3
) -> dict:
    capped = {}
    while True:
        remaining = fraction * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        quotas = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        over_cap = {
            s: max_copies * sizes[s]
            for s in quotas
            if quotas[s] > max_copies * sizes[s]
        }
        if not over_cap:
            return capped | quotas
        capped |= over_cap


def nearest(rows: list[dict], k: int = 20) -> list[tuple]:
    """Return the top ``k`` neighbors by dot product for each id divisible by 20.

    Each result is a ``(query_id, rank, vec_id, score)`` tuple.
    """

    def has_valid_embedding(row):
        vector = np.array(row["embedding"] or [], float)
        return np.isfinite(vector).all() and vector.any()

    rows_by_id = deduplicate_by_id(
        list(filter(has_valid_embedding, rows)), "vec_id", "embedding"
    )
    vectors = {vec_id: np.array(row["embedding"]) for vec_id, row in rows_by_id.items()}
    neighbors = []
    for query_id, query in vectors.items():
        if query_id % 20 == 0:
            candidates = (
                (vec_id, v)
                for vec_id, v in vectors.items()
                if vec_id != query_id and len(v) == len(query)
            )
            top_k = sorted(
                (-np.cumsum(query * vector)[-1], vec_id)
                for vec_id, vector in candidates
            )[:k]
            neighbors += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]
    return neighbors
