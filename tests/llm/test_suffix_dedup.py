"""Tests for removing repeated byte sequences against a brute-force reference."""

import random

import pytest

from barscreen.llm.suffix_dedup import remove_repeated_bytes
from barscreen.llm.superkmers import WindowSearch
from tests.llm.brute_force import remove_byte_ranges, find_repeated_byte_ranges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("length", [200, 45])
def test_removed_spans_match_brute_force(spark, length):
    rng = random.Random(length)
    base = generate_text("base", 900)
    sizes = [length + delta for delta in (-1, 0, 1, 30, 150, 600)] * 12
    excerpts = [base[(start := rng.randrange(3000)) : start + size] for size in sizes]
    text_to_split = generate_text("halves", 200)[: 2 * length - 2]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            base,
            base,
            generate_text("long", 30_000) + base[:700],
            text_to_split,
        ]
        + [
            text_to_split[: length - 1],
            text_to_split[length - 1 :],
            "z" * length,
            "y" * (length + 1),
        ]
        + [
            "ab" * 30_000,
            "停牌" * 90,
            generate_text("cycle", 12) * 9,
            "\x00" * 300 + "\x01" + "\x00" * 30,
        ]
        + [replace_random_words(base, n, n + 1) for n in range(25)]
        + [
            generate_text(n, n % 7 * 20) + excerpt + generate_text(-n, n % 5 * 20)
            for n, excerpt in enumerate(excerpts)
        ]
        + [
            f"{n}<{generate_text(n // 2, 99)[: length - 2 + n // 2 % 3]}{n}"
            for n in range(100, 160)
        ]
    )
    rows = remove_repeated_bytes(
        documents(spark, texts), length, block_size=20_000
    ).collect()
    expected_spans = find_repeated_byte_ranges(texts, length)
    assert {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in rows
    } == expected_spans
    for row in rows:
        assert row.kept == remove_byte_ranges(
            texts[row.doc_id], expected_spans[row.doc_id]
        )
        assert (
            row.n_bytes
            == len(row.kept) + row.n_removed
            == len((row.text or "").encode())
        )


def test_ranks_find_interior_of_repeat_without_window_search(spark, monkeypatch):
    monkeypatch.setattr(
        WindowSearch, "repeated_spans", lambda _, df: df.drop("text").limit(0)
    )
    passage = generate_text("passage", 600)
    texts = {
        doc_id: f"{generate_text(doc_id, 300)} {passage} {generate_text(-doc_id, 300)}"
        for doc_id in (1, 2)
    }
    for row in remove_repeated_bytes(documents(spark, texts)).collect():
        assert len(passage) - 200 < row.n_removed <= len(passage) + 4


def test_treats_each_row_as_a_separate_document(spark):
    duplicate = generate_text(1, 150)
    unique = generate_text(2, 150)
    null_id_text = generate_text(3, 150)
    rows = [
        (1, duplicate),
        (1, duplicate),
        (1, unique),
        (None, null_id_text),
        (None, None),
    ]
    result = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert sorted(row.kept.decode() for row in result) == sorted(
        ["", "", "", unique, null_id_text]
    )
