"""Test the backtracking BPE encoder and its decoder against the tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barscreen.llm import bpe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "\n",
    "'s",
    "'LL",
    "the",
    "ing",
    "a",
    "=",
    "-",
    "0",
    "é",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def assert_same_ids(codec, library, texts):
    ids = codec.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=400)
@given(
    text=st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    )
)
def test_encode_matches_reference_and_round_trips(codec, library, text):
    assert_same_ids(codec, library, [text])


def test_encodes_long_pretokens_and_recent_unicode_characters(codec, library):
    letters = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    recent_unicode = "a՘'s Ᲊ's \U000323b0's \U00011de0's"
    assert_same_ids(
        codec,
        library,
        ["a" * 50_001, "=" * 9_999, " " * 5_000 + "x", letters, recent_unicode],
    )


def test_handles_competing_and_unreachable_merges(tmp_path, library):
    config = json.loads(library.to_str())
    rng = random.Random(2)
    model, tokens = config["model"], ["a", "b"]
    model["vocab"] = {
        token: token_id for token, token_id in model["vocab"].items() if token_id < 256
    }
    model["merges"], config["added_tokens"] = [], []
    while len(tokens) < 40:
        pair = rng.choices([token for token in tokens if len(token) < 5], k=2)
        if (merged := "".join(pair)) not in tokens:
            tokens.append(merged)
            model["merges"].append(pair)
            model["vocab"][merged] = len(model["vocab"])
    (path := tmp_path / "small.json").write_text(json.dumps(config))
    texts = ["".join(rng.choices("ab", k=length % 30)) for length in range(3000)]
    assert_same_ids(bpe.Codec(path), Tokenizer.from_file(str(path)), texts)


@settings(deadline=None)
@given(
    ids=st.lists(st.one_of(st.integers(0, 255), st.integers(0, 50_300)), max_size=12)
)
def test_decode_matches_reference_for_arbitrary_ids(codec, library, ids):
    (text,) = codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(bpe.vocabulary_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_and_preserve_columns(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, 1))
    path = bpe.vocabulary_path()
    result = bpe.decode(bpe.encode(docs_df, path), path).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    for row in result:
        assert row.token_ids == library.encode(row.text or "").ids
        assert row.decoded == (row.text or "")


def test_decode_skips_null_and_unknown_ids(codec):
    ids = pa.array([None, [], [64, None, -1, 10**9, 65]], pa.list_(pa.int64()))
    assert codec.decode(ids).to_pylist() == ["", "", "ab"]
