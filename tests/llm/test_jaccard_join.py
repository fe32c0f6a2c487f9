"""Test the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest

from barscreen.llm import jaccard_join
from barscreen.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from barscreen.llm.jaccard_tiles import Similarity, TextTile
from barscreen.llm.rarity import Rarity
from tests.llm.brute_force import (
    find_connected_components,
    find_jaccard_pairs,
    build_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 30_000)
    edit_chain = [generate_text("chain", 100)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    # Sharing 3n of 4n shingles exactly meets the similarity threshold; one fewer falls below it.
    boundary_texts = [
        generate_text(n, size + 4)
        for n in range(1, 30)
        for size in (4 * n, 3 * n - n % 2)
    ]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "",
            "a b c d",
            "a b c d e",
            long_text,
            replace_random_words(long_text, 0, 500),
            base_text.upper(),
        ]
        + [base_text] * 20
        + [replace_random_words(base_text, seed, seed % 7 + 1) for seed in range(70)]
        + [
            f"{generate_text('boilerplate', 40)} {generate_text(seed, seed % 12)}"
            for seed in range(40)
        ]
        + edit_chain
        + boundary_texts
    )


@pytest.mark.parametrize("tile_side", [256, 5])
def test_components_match_brute_force(spark, texts, tile_side):
    component_ids = find_connected_components(texts, find_jaccard_pairs(texts))
    rows = jaccard_components(documents(spark, texts), tile_side=tile_side).collect()
    expected = [
        (i, len(build_shingles(texts[i])), component_ids[i]) for i in sorted(texts)
    ]
    assert sorted(map(tuple, rows)) == expected


def test_pairs_and_membership_cover_all_matches(spark, texts):
    pairs_df, members_df = jaccard_pairs(
        documents(spark, texts), Similarity(60, 3), tile_side=16
    )
    canonical_ids = dict(members_df.collect())
    expected = {
        (*sorted((canonical_ids[left_id], canonical_ids[right_id])), *sizes)
        for (left_id, right_id), sizes in find_jaccard_pairs(texts, 60, 3).items()
        if sizes[0] < sizes[1]
    }
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)
    for doc_id, text in texts.items():
        assert build_shingles(texts.get(canonical_ids[doc_id]), 3) == build_shingles(
            text, 3
        )


def test_star_shaped_component_needs_no_tile_grid(spark, monkeypatch):
    def grid_spy(members_df):
        grid_row_counts.append(members_df.count())
        return original_grid(members_df)

    base_text = generate_text("base", 180)
    original_grid = jaccard_join._grid
    grid_row_counts = []
    monkeypatch.setattr(jaccard_join, "_grid", grid_spy)
    texts = dict(
        enumerate(
            [
                *(replace_random_words(base_text, seed, 4) for seed in range(600)),
                base_text,
            ]
        )
    )
    rows = jaccard_components(documents(spark, texts), tile_side=20).collect()
    assert {row.component_id for row in rows} == {0} and grid_row_counts == [0]


def generate_low_overlap_texts(num_docs: int) -> dict[int, str]:
    """Generate dissimilar texts in which each pair shares one short phrase."""
    return {
        doc_id: " ".join(
            f"{generate_text(sorted((doc_id, other_id)), 7)} {generate_text(('own', doc_id, other_id), 50)}"
            for other_id in range(num_docs)
        )
        for doc_id in range(num_docs)
    }


@pytest.fixture
def unnoticed_repeats(monkeypatch):
    """Simulate a large corpus, where rare repeated phrases go undetected across separate blocks."""
    monkeypatch.setattr(
        Rarity, "measure", lambda *_: Rarity(np.zeros(1 << 23, np.uint8))
    )


def test_texts_with_incidental_overlap_are_not_candidates(
    spark, monkeypatch, unnoticed_repeats
):
    def circles_spy(profiles_df):
        candidate_ids.update(row.doc for row in profiles_df.select("doc").collect())
        return original_circles(profiles_df)

    texts = generate_low_overlap_texts(30)
    original_circles = jaccard_join._circles
    candidate_ids = set()
    monkeypatch.setattr(jaccard_join, "_circles", circles_spy)
    docs_df = documents(
        spark, texts | {100: replace_random_words(texts[0], 0, 20), 101: texts[1]}
    )
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs_df).collect()
    ) == list(texts)
    assert candidate_ids == {0, 100}


def test_signatures_are_replicated_to_candidate_groups_in_bounded_batches(
    spark, monkeypatch, unnoticed_repeats
):
    def per_tile_spy(tiles_df, *args):
        if "bitmap" in tiles_df.columns:
            batch_sizes.append(tiles_df.count())
        return original_per_tile(tiles_df, *args)

    texts, original_per_tile, batch_sizes = (
        generate_low_overlap_texts(60),
        jaccard_join._per_tile,
        [],
    )
    monkeypatch.setattr(jaccard_join, "_per_tile", per_tile_spy)
    texts |= {100 + i: replace_random_words(text, i, 5) for i, text in texts.items()}
    rows = jaccard_components(documents(spark, texts)).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows) == [
        (i, i % 100) for i in texts
    ]
    assert max(batch_sizes) < 8 * len(texts) < sum(batch_sizes) / 2


@pytest.mark.parametrize("percent", [1, 30, 75, 95, 100])
def test_probe_prefixes_of_similar_sets_meet_overlap_bound_in_worst_case_order(percent):
    similarity = Similarity(percent)
    size, other_size, overlap = np.indices((120, 120, 120)).reshape(3, -1) + 1
    is_match = (overlap <= np.minimum(size, other_size)) & similarity.is_reached(
        overlap, size + other_size
    )
    prefix_overlap = overlap - np.maximum(
        size - similarity.probe(size), other_size - similarity.probe(other_size)
    )
    assert (similarity.probe(size) - prefix_overlap <= similarity.most_lonely(size))[
        is_match
    ].all()


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}, {1: "alone"}])
def test_documents_without_shared_shingles_form_singleton_components(spark, texts):
    rows = jaccard_components(documents(spark, texts)).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows) == [
        (i, i) for i in texts
    ]


def test_signature_filter_keeps_all_matches_with_few_false_positives():
    base_text = generate_text("base", 200)
    texts = [
        replace_random_words(base_text, seed, random.Random(seed).randrange(12))
        for seed in range(80)
    ]
    tile = TextTile(Similarity(), [text.encode() for text in texts], np.arange(80))
    candidate_pairs = {
        (a, b) for a in range(80) for b in tile.plausible(a, np.arange(a + 1, 80))
    }
    matches = find_jaccard_pairs(dict(enumerate(texts)))
    assert matches.keys() <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        matches
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 0, 1)),
        (7, other_text),
        (8, other_text),
        (None, text),
    ]
    rows += [
        (1, None),
        (2, None),
        (3, ""),
        (9, generate_text(3, 60)),
        (None, text),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 2, 3, 5, 9, None, None]
    )
    assert [row.text for row in deduplicated if row.doc_id == 9] == [
        generate_text(3, 60)
    ]
