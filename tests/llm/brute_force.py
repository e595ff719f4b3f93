"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_substrings(rows, window_size: int = 20) -> list[list[str]]:
    """Return the words of each ``(doc_id, text)`` row, removing n-grams that occurred earlier."""
    documents = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]

    def get_ngrams(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, words in sorted(documents):
        for ngram in get_ngrams(words):
            first_doc_ids.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, words in documents:
        seen, removed_positions = set(), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if first_doc_ids[ngram] < doc_id or ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def shingle_weights(text: str | None, width: int = 5) -> dict[tuple, float]:
    words = split_words(text)
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(a / xi, b / yi) for (a, b), n in pair_counts.items())
        for (xi, yi), count in pair_counts.items()
        if xi and yi
    )


def classes(rows, threshold: float = 0.8) -> dict[int, int]:
    """Map each document ID to the minimum ID in its connected component of near-duplicates."""
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    pairs = combinations(weights, 2)
    min_similarity = threshold - 1e-9
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(weights[a], weights[b]) > min_similarity
    ]
    return dict(zip(weights, weights)) | least_connected(edges)


def least_connected(edges) -> dict[int, int]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def top_scores(rows, query_rows, k: int) -> list[tuple]:
    """Return the top-k ``(query_id, rank, vec_id, score)`` from ``(vec_id, embedding)`` rows."""

    def quantize_valid(vector_rows):
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in vector_rows
            if None not in (vec_id, vector, *(vector or []))
            and all(map(math.isfinite, vector))
        ]

    results, candidates = [], quantize_valid(rows)
    for query_id, query in quantize_valid(query_rows):
        others = [(i, vector) for i, vector in candidates if i != query_id]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        ]
        results += [
            (query_id, n + 1, i, -score)
            for n, (score, i) in enumerate(sorted(scores)[:k])
        ]
    return results


def best_fit_loads(lengths, capacity: int) -> list[int]:
    """Return the sorted sequence loads produced by best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def mix_targets(
    sizes: dict, weight_cycle=(3, 1, 2), budget_ratio: float = 1.5, max_copies: int = 2
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in uncapped
            if targets[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
