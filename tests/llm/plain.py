"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def classes(num_nodes, edges):
    """Return (smallest node ID in its connected component, degree) for each node 0, 1, ..."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for root in range(num_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [(component_ids[node], len(neighbors[node])) for node in range(num_nodes)]


def jaccard_clusters(texts, shingle_size=5, threshold=Fraction(4, 5)):
    shingles = {
        doc_id: {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        }
        for doc_id, tokens in enumerate(map(words, texts))
        if tokens
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]
    return classes(len(texts), edges)


def remove_repeated_spans(texts, min_bytes):
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        raw[i : i + min_bytes]
        for raw in encoded
        for i in range(len(raw) - min_bytes + 1)
    )
    results = []
    for raw in encoded:
        is_removed = bytearray(len(raw))
        for i in range(len(raw) - min_bytes + 1):
            if ngram_counts[raw[i : i + min_bytes]] > 1:
                is_removed[i : i + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", is_removed)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(raw, is_removed) if not removed),
            )
        )
    return results


def find_pii_spans(text):
    """Return (kind, start, end) spans for PII in standard formats, ordered by start, then kind."""

    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(digit << i % 2) for i, digit in enumerate(reversed(digits))
            )
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def water_filling_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at ``max_epochs`` times its size."""
    targets, unallocated = {}, {source for source in sizes if weights[source]}
    while unallocated:
        remaining, total_weight = budget - sum(targets.values()), sum(
            weights[source] for source in unallocated
        )
        shares = {
            source: remaining * weights[source] / total_weight for source in unallocated
        }
        capped = {
            source
            for source in unallocated
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= {source: max_epochs * sizes[source] for source in capped} or shares
        unallocated -= targets.keys()
    return {source: targets.get(source, 0) for source in sizes}
