"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PHRASE_LABELS = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def match_base_phrases(text: str | None) -> tuple:
    """Match the base license phrases and return (word count, match count, first start, last start, labels)."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in _PHRASE_LABELS.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingle_set(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return sorted(
        {
            (
                min(left_id, right_id),
                max(left_id, right_id),
                len(left & right),
                len(left | right),
            )
            for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
            if left_id != right_id
            and left & right
            and len(left & right) >= Fraction(threshold) * len(left | right)
        }
    )


def connected_components(edges: list[tuple]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst, *_ in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def repeated_spans(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def top_k(
    queries: dict[int, list[int]], vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(map(int.__mul__, query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def kneser_ney(counts: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """Compute P(word | class, previous word) from dense counts indexed by class, previous word and word."""

    def interpolate(
        ngram_counts: np.ndarray, backoff: np.ndarray | float
    ) -> np.ndarray:
        discounted_probs = np.maximum(ngram_counts - discount, 0) / np.maximum(
            ngram_counts.sum(axis=-1, keepdims=True), 1
        )
        return (
            discounted_probs
            + (1 - discounted_probs.sum(axis=-1, keepdims=True)) * backoff
        )

    pooled_probs = interpolate(
        np.count_nonzero(counts.sum(axis=0), axis=0), 1 / counts.shape[-1]
    )
    return interpolate(
        counts,
        interpolate(np.count_nonzero(counts, axis=1, keepdims=True), pooled_probs),
    )
