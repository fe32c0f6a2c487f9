"""Byte-pair encoding and decoding in linear time.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's bytes alone yields the same two tokens. The encoder therefore
does not replay merges. It finds the longest token at each position with an Aho-Corasick automaton
and backtracks to shorter tokens when a pair is incompatible.
"""

import json
import math
import os
import re
import sys
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.normalizers import Replace

from barscreen.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    unpack_list_array,
    concat_ranges,
    find_run_offsets,
)
from barscreen.llm.tasks import apply_in_blocks, share, utf8, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Byte-level pre-tokenizer pattern; L, N and S stand for letters, numbers and whitespace.
_PRETOKENIZER_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 32


def vocabulary_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` by encoding each text with the byte-level BPE tokenizer at ``path``.

    No tokens are inserted and no truncation or padding is applied. Special tokens that appear in
    the text map to their own ids. Null or empty text yields no tokens. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. An existing
    ``token_ids`` column is replaced; other columns pass through.
    """
    codec = share(df.sparkSession, Codec(path))
    token_ids = apply_in_blocks(
        lambda texts: codec.value.encode(texts), "array<int>", utf8(text_col)
    )
    return df.withColumn("token_ids", token_ids)


def decode(df: DataFrame, path: str, token_ids_col: str = "token_ids") -> DataFrame:
    """Add or replace ``decoded`` with the text of the token ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = share(df.sparkSession, Codec(path))
    decoded = apply_in_blocks(
        lambda ids: codec.value.decode(ids), "string", col(token_ids_col)
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through Python."""
    codec = share(df.sparkSession, Codec(path))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "text"]
        )

    result_struct = apply_in_blocks(
        round_trip, "ids array<int>, text string", utf8(text_col)
    )
    return with_struct_fields(df, result_struct, ids="token_ids", text="decoded")


class Codec:
    """Batch encoder and decoder whose size is proportional to the vocabulary."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        token_strings = {
            token: name.translate(char_to_byte) for name, token in vocab.items()
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._pieces = _PieceEncoder(token_strings, merges)

        self._specials = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._basic_pattern, self._full_pattern = _compile_pretokenizer_patterns()

        token_bytes = {
            token: string.encode("latin-1") for token, string in token_strings.items()
        }
        token_bytes |= {
            token: content.encode() for content, token in self._specials.items()
        }
        # All unknown ids map to an empty sentinel entry at the end of the table.
        table = [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        self._lengths = np.array([len(entry) for entry in table])
        self._offsets = lengths_to_offsets(self._lengths)
        self._bytes = np.frombuffer(b"".join(table), np.uint8)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        packed = [
            self._packed_ids(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed])
        return to_list_array(offsets, np.frombuffer(b"".join(packed), np.int32))

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text using the offset table."""
        offsets, values = unpack_list_array(token_ids)
        ids = values.fill_null(-1).to_numpy()
        unknown_id = len(self._lengths) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self._lengths[ids]
        data = self._bytes[concat_ranges(self._offsets[ids], lengths)]
        texts = to_binary_array(lengths_to_offsets(lengths)[offsets], data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _packed_ids(self, text: str) -> bytes:
        in_basic_plane = len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self._basic_pattern if in_basic_plane else self._full_pattern
        parts = []
        for segment in self._special_pattern.split(text):
            if segment in self._specials:
                parts.append(array("i", [self._specials[segment]]))
            else:
                parts.extend(map(self._pieces.__getitem__, pattern.findall(segment)))
        return b"".join(parts)


class _TokenCompatibilityCache(dict):
    """Lazily populated cache of whether two tokens can be adjacent."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        self.pair_rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _CACHE_SIZE:
            self.clear()
        self[pair] = compatible = self.stay_apart(*pair, math.inf)
        return compatible

    def stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge crosses the tokens' boundary, undoing their merges in reverse order."""
        while self.pair_rank.get((left, right), math.inf) >= rank_limit:
            if self.rank[left] > self.rank[right]:
                rank_limit = self.rank[left]
                left = self.halves[left][1]
            elif right in self.halves:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins this tie.
                rank_limit = self.rank[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False


class _PieceEncoder(dict):
    """Maps a pre-tokenized piece to its packed token ids, caching recent results."""

    def __init__(
        self, token_strings: dict[int, str], merges: list[tuple[int, int, int]]
    ) -> None:
        self.length = {token: len(string) for token, string in token_strings.items()}
        self.compatible = cache = _TokenCompatibilityCache(merges)
        cache.rank = {token: -1 for token, length in self.length.items() if length == 1}
        if len(cache.rank) < 256:
            raise ValueError(
                "the vocabulary must hold a token for each of the 256 bytes"
            )
        for rank, (left, right, token) in enumerate(merges):
            # Skip unreachable merges, which are always preempted by an earlier merge.
            if (
                left in cache.rank
                and right in cache.rank
                and cache.stay_apart(left, right, rank)
            ):
                cache.rank[token], cache.halves[token] = rank, (left, right)

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in cache.rank:
            self.automaton.add_word(token_strings[token], token)
        self.automaton.make_automaton()
        self.shorter = {
            token: self._longest_prefix(token_strings[token][:-1])
            for token in cache.rank
        }

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._search(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _CACHE_SIZE:
                self.clear()
            self[piece] = packed
        return packed

    def _longest_prefix(self, text: str) -> int | None:
        while text and text not in self.automaton:
            text = text[:-1]
        return self.automaton.get(text) if text else None

    def _search(self, piece: str) -> list[int]:
        """Tokenize a piece by greedy longest match with backtracking.

        Only one compatible sequence ends at any position, so no dead end is visited twice.
        """
        length = self.length
        shorter = self.shorter
        compatible = self.compatible
        longest = {
            last + 1 - length[token]: token
            for last, token in self.automaton.iter(piece)
        }
        tokens = []
        dead_ends = set()
        position = 0
        size = len(piece)
        token = longest[0]
        while position < size:
            if token is None:
                dead_ends.add(position)
                position -= length[tokens[-1]]
                token = shorter[tokens.pop()]
                continue
            end = position + length[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                position, token = end, longest.get(end)
            else:
                token = shorter[token]
        return tokens


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            added.get(option)
            for added in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (U+0100 and up) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _compile_pretokenizer_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile a split pattern for the Basic Multilingual Plane and a slower one for all Unicode.

    The set of letters varies by Unicode version, so the character classes are derived from the
    ``tokenizers`` library, which defines the file format.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    # Process in chunks because the library uses at least 100 bytes of memory per character.
    chunks = [
        chunk.astype("<u4").tobytes().decode("utf-32-le")
        for chunk in np.array_split(code_points, 64)
    ]
    basic, full = {}, {}
    for name, expression in _CHAR_CLASSES.items():
        matched_chars = "".join(
            map(Replace(Regex(f"[^{expression}]+"), "").normalize_str, chunks)
        )
        members = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        basic[name], full[name] = _to_char_class(
            members[members <= 0xFFFF]
        ), _to_char_class(members)
    return re.compile(_PRETOKENIZER_TEMPLATE.format(**basic)), re.compile(
        _PRETOKENIZER_TEMPLATE.format(**full)
    )


def _to_char_class(code_points: np.ndarray) -> str:
    offsets = find_run_offsets(code_points - np.arange(len(code_points)))
    spans = zip(code_points[offsets[:-1]], code_points[offsets[1:] - 1])
    return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in spans)
