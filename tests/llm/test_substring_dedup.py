"""Tests for keep-first passage deduplication against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from barscreen.llm import superkmers
from barscreen.llm.rarity import Rarity
from barscreen.llm.spans import keyed_texts
from barscreen.llm.substring_dedup import remove_repeated_passages
from barscreen.llm.superkmers import WindowSearch
from barscreen.llm.words import Words
from tests.llm.brute_force import deduplicate_passages, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("window, block_size", [(20, 20_000), (3, 1 << 20)])
def test_retained_words_match_brute_force(spark, window, block_size):
    base = generate_text("base", 120)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text("long", 50_000) + " " + base,
            "ha " * 500,
            "a b c " * 7,
        ]
        + [base] * 60
        + [replace_random_words(base, seed, 3) for seed in range(40)]
        + [generate_text(seed, 300, vocabulary=2) for seed in range(20)]
        + [
            f"{generate_text(n, 9)}\n{generate_text(n % 3, 19 + n % 3)}\t{generate_text(-n, 9)}"
            for n in range(3, 30)
        ]
    )
    docs = documents(spark, texts)
    rows = remove_repeated_passages(docs, window, block_size=block_size).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == deduplicate_passages(
        texts, window
    )
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(split_words(row.text))


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b\tc y \r\nz "),
        (2, "other text\na b c\n"),
        (3, None),
        (None, "a b c"),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), 3
    ).collect()
    assert_conflicting_columns_preserved(result)
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_spans))) for row in result
    ]
    assert sorted(actual, key=str) == [
        (1, "a b c", []),
        (1, "a b c", []),
        (2, " x\n\ny \r\nz ", [(1, 4)]),
        (2, "other text", [(2, 5)]),
        (3, None, []),
        (None, "", [(0, 3)]),
    ]


def build_shuffle_records(
    search: WindowSearch, rarity: Rarity, texts: list[str], num_buckets: int
) -> list[dict]:
    """Return the shuffle records emitted when each text is processed as a separate batch."""
    rows = [
        {"doc": n, "variant": 0, "start": 0, "text": t.encode()}
        for n, t in enumerate(texts)
    ]
    batches = (pa.RecordBatch.from_pylist([row]) for row in rows)
    return [
        record
        for batch in batches
        for record in search.parcels(batch, rarity, num_buckets).to_pylist()
    ]


def test_shared_boilerplate_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 10)} {generate_text('line', 18)} {generate_text(-n, 10)}"
        for n in range(1, 300)
    ]
    search = WindowSearch(Words, 20, 5, False, 1 << 20)
    docs = keyed_texts(documents(spark, assign_doc_ids(texts)), "doc_id", "text")
    rarity = Rarity.measure(docs, search.distinct_runs, search.block_size)
    bucket_sizes = np.bincount(
        [
            record["bucket"]
            for record in build_shuffle_records(search, rarity, texts, 50)
        ]
    )
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_batched_bucket_counting_is_exact_when_all_hashes_collide(monkeypatch):
    def make_colliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(superkmers, "window_hashes", make_colliding_hashes)
    texts = [generate_text(seed, 12, vocabulary=3) for seed in range(30)]
    search = WindowSearch(Words, 4, 2, False, block_size=50)
    records = build_shuffle_records(
        search, Rarity(np.zeros(1 << 23, np.uint8)), texts, 1
    )
    spans = np.concatenate(list(search.count_bucket(reversed(records))))
    removed = {
        (doc, start + offset)
        for doc, _, start, length in spans
        for offset in range(length)
    }
    retained_words = {
        doc: [
            word
            for pos, word in enumerate(split_words(text))
            if (doc, pos) not in removed
        ]
        for doc, text in enumerate(texts)
    }
    assert retained_words == deduplicate_passages(dict(enumerate(texts)), 4)


def test_windows_of_only_frequent_words_are_bucketed_individually():
    search = WindowSearch(Words, 20, 5, False, 1 << 20)
    all_common = np.full(1 << 23, 40, np.uint8)
    records = build_shuffle_records(
        search, Rarity(all_common), [generate_text(0, 60)] * 2, 10**9
    )
    assert len(records) == 2 * len({record["bucket"] for record in records}) == 2 * 41
