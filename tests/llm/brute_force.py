"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
from collections import Counter, defaultdict
from itertools import combinations

TextsById = dict[int, str | None]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def build_shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts} - {()}


def deduplicate_passages(texts: TextsById, window_size: int) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_indices = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            passage = b" ".join(words[start : start + window_size])
            if passage in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicate_indices
        ]
    return deduplicated


def find_repeated_byte_ranges(
    texts: TextsById, min_length: int
) -> dict[int, list[tuple[int, int]]]:
    def hash_windows(text: str | None) -> list[int]:
        data = (text or "").encode()
        return [
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        ]

    counts = Counter()
    ranges_by_doc = {doc_id: [] for doc_id in texts}
    for text in texts.values():
        counts.update(hash_windows(text))
    for doc_id, ranges in ranges_by_doc.items():
        for start, window_hash in enumerate(hash_windows(texts[doc_id])):
            if counts[window_hash] > 1:
                range_start = (
                    ranges.pop()[0] if ranges and ranges[-1][1] >= start else start
                )
                ranges.append((range_start, start + min_length))
    return ranges_by_doc


def remove_byte_ranges(text: str | None, ranges: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(ranges):
        del data[start:end]
    return bytes(data)


def find_jaccard_pairs(
    texts: TextsById, threshold_pct: int = 75, width: int = 5
) -> dict[tuple, tuple]:
    """Return intersection and union sizes for each ID pair that meets the Jaccard threshold."""
    sets = {i: build_shingles(texts[i], width) for i in sorted(texts)}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, shingle_count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += shingle_count
    sizes = {
        (a, b): (n, len(sets[a]) + len(sets[b]) - n) for (a, b), n in overlaps.items()
    }
    return {
        pair: (n, union)
        for pair, (n, union) in sizes.items()
        if 100 * n >= threshold_pct * union
    }


def find_connected_components(
    texts: TextsById, edges: dict[tuple, tuple]
) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
