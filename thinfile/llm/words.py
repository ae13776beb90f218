"""Vectorized word tokenization, hashing and sliding windows for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from thinfile.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    get_list_offsets,
    concat_ranges,
)

# Odd 64-bit multipliers: the increment and the two mixing constants of SplitMix64.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Words of up to this many bytes use vectorized hashing in 8-byte blocks. The masks keep 0 to 8 bytes of a block.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i contains `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word, in order."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window within a text, and per-text offsets into those indices."""
        return sliding_windows(self.bounds, width)


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each `width`-element window within a list, and per-list offsets into those indices."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with per-text offsets. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), get_list_offsets(word_lists)


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts with `tokenize_words` and dictionary-encode the words."""
    words, offsets = tokenize_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Much cheaper than `dictionary_encode_words` when only hashes are needed."""
    data, offsets = flatten_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = lengths.astype(np.uint64) * GOLDEN
    pending = slice(None)
    for position in range(0, _SHORT_WORD_BYTES, 8):
        block = uint64_view[starts[pending] + position] & _BYTE_MASKS.take(
            lengths[pending] - position, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > position + 8)
    long_words = words.take(pending).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_words)
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can be used as a hash."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_A
    values ^= values >> np.uint64(27)
    values *= MIX_B
    values ^= values >> np.uint64(31)
    return values


def window_hashes(
    hashes: np.ndarray, width: int, base: np.uint64 = GOLDEN
) -> np.ndarray:
    """Return a 64-bit hash of each window of `width` hashes. A different odd `base` gives an independent hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    result = np.empty(num_windows, np.uint64)
    for start in range(
        0, num_windows, 2**15
    ):  # process in chunks that fit in the CPU cache
        end = min(start + 2**15, num_windows)
        acc = hashes[start:end].copy()
        for offset in range(1, width):
            acc *= base
            acc += hashes[start + offset : end + offset]
        result[start:end] = mix64(acc)
    return result
