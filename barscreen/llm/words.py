"""Tokenise blocks of texts into word sequences and sets of hashed word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barscreen.llm.arrays import (
    to_list_array,
    unpack_binary_array,
    lengths_to_offsets,
    unpack_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    window_hashes,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.BinaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise a binary column on ASCII whitespace."""
        strings = texts.cast(pa.binary()).view(pa.string())
        offsets, words = unpack_list_array(pc.ascii_split_whitespace(strings))
        encoded = words.view(pa.binary()).dictionary_encode()
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_idx = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        ids = np.delete(encoded.indices.to_numpy(), empty_idx)
        return cls(
            ids, offsets - np.searchsorted(empty_idx, offsets), encoded.dictionary
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across blocks."""
        offsets, data = unpack_binary_array(self.vocabulary)
        return _hash_spans(data, offsets[:-1], np.diff(offsets))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in order."""
        return self.vocabulary_hashes()[self.ids]

    def spell(self, positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Join the words in each sequence of ``positions`` with single spaces."""
        return pc.binary_join(
            to_list_array(offsets, self.vocabulary.take(self.ids[positions])), b" "
        )


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in concatenated texts."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte > continues_word[:-1]),
        np.flatnonzero(is_word_byte > continues_word[1:]) + 1,
    )


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and values of each text's distinct shingles, as sorted signed 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, or
    none if it has no words.
    """
    text_offsets, data = unpack_binary_array(texts)
    starts, ends = word_spans(text_offsets, data)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    word_offsets = np.searchsorted(starts, text_offsets)
    word_counts = np.diff(word_offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        _hash_spans(lowercased, starts, ends - starts),
        word_offsets[1:].repeat(padding),
        0,
    )
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return sorted_sets(
        lengths_to_offsets(shingle_counts),
        window_hashes(padded, width)[starts].view(np.int64),
    )


def sorted_sets(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning new offsets and values. Mutates ``values``."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    run_starts = find_run_offsets(values, offsets_to_segment_ids(offsets))[:-1]
    return np.searchsorted(run_starts, offsets), values[run_starts]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorised eight-byte steps, falling back to xxHash for the few long ones."""
    padded = np.append(data, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    seeds = mix64(np.arange(_LONG_WORD_BYTES + 1)).take(lengths, mode="clip")
    hashes = mix64(
        seeds ^ byte_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending_idx] - offset
        chunks = byte_windows[starts[pending_idx] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunks)
        pending_idx = pending_idx[remaining > 8]
    for i in pending_idx.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
