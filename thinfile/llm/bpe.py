"""Byte-pair encoding (BPE) and decoding. Encoding uses an inverted index of pair occurrences.

Each task concatenates the distinct pre-tokenized pieces of its texts and indexes the positions of every adjacent pair
that the vocabulary can merge. It then processes the indexed merge ranks in ascending order, merging all occurrences of
a rank at once and adding the resulting pairs to the index. Large partitions are indexed in slices to bound memory.
No shuffle is required.
"""

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thinfile.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    get_list_offsets,
    find_run_starts,
    segment_sums,
    sliced_udf,
)
from thinfile.llm.vocabulary import (
    ADDED_TOKEN_MARKER,
    PLAIN_WORD_PATTERN,
    Vocabulary,
    split_plain_words,
)
from thinfile.llm.words import dictionary_encode_words

INDEX_BYTES = 12 * 2**20

_DELETED = -1


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, matching the tokenizers library with `add_special_tokens=False`.

    An added token that appears literally in the text is encoded as its id. Null or empty text yields an empty list.
    Rows are encoded independently, and other columns are unaffected.
    """
    return sliced_udf(
        partial(encode_texts, vocabulary), "array<int>", get_index_bytes(vocabulary)
    )(text.cast("string"))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. If the vocabulary has no decoder, tokens are space-joined.

    Null and unknown ids are skipped. A null or empty list yields an empty string.
    """
    return sliced_udf(partial(decode_ids, vocabulary), "string", INDEX_BYTES)(
        F.coalesce(ids, F.array())
    )


def get_index_bytes(vocabulary: Vocabulary) -> int:
    """Return the number of bytes of text to index at once.

    The limit is higher for vocabularies that drop whitespace, since only they allow words to be deduplicated before
    pre-tokenization.
    """
    return INDEX_BYTES if vocabulary.by_words else INDEX_BYTES // 4


class PairIndex:
    """One doubly linked list of symbols per piece, with an index from merge rank to its pair's start positions."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        sentinel = len(symbols)
        self.symbols = np.append(symbols, np.int32(_DELETED))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[offsets[1:] - 1] = self.after[sentinel] = self.before[offsets] = (
            sentinel
        )
        self.merges = merges
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self.pair_ranks = np.argsort(pairs)
        self.pairs = np.append(pairs[self.pair_ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, sentinel, 2**19):
            self._file(np.arange(start, min(start + 2**19, sentinel), dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges in rank order and return the symbols, with `_DELETED` at each merged pair's right side."""
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged = self.merges[rank].tolist()
            starts = np.concatenate(self.positions.pop(rank))
            # Lazy deletion: drop entries invalidated by earlier merges here, instead of searching for them on merge.
            starts = starts[
                (self.symbols.take(starts) == left)
                & (self.symbols.take(self.after.take(starts)) == right)
            ]
            if left == right:
                starts = self._without_overlaps(np.unique(starts))
            if len(starts):
                right_positions = self.after.take(starts)
                next_positions = self.after.take(right_positions)
                self.symbols[starts], self.symbols[right_positions] = merged, _DELETED
                self.after[starts], self.before[next_positions] = next_positions, starts
                self._file(np.concatenate([self.before.take(starts), starts]))
        return self.symbols[:-1]

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, since overlapping pairs merge from left to right."""
        indices = np.arange(len(starts))
        is_run_start = self.before[starts] != np.roll(starts, 1)
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, starts: np.ndarray) -> None:
        pairs = self.symbols.take(starts).astype(np.int64) << 32 | self.symbols.take(
            self.after.take(starts)
        )
        order = pairs.argsort()
        pairs = pairs.take(order)
        starts = starts.take(order)
        run_starts = find_run_starts(pairs)
        pair_indices = self.pairs.searchsorted(pairs[run_starts])
        is_mergeable = self.pairs[pair_indices] == pairs[run_starts]
        ranks = self.pair_ranks[pair_indices[is_mergeable]]
        run_ends = np.append(run_starts[1:], len(pairs))
        for rank, run_start, run_end in zip(
            ranks.tolist(),
            run_starts[is_mergeable].tolist(),
            run_ends[is_mergeable].tolist(),
            strict=True,
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(starts[run_start:run_end])


def _encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.ListArray:
    """Return the token ids of each piece. An added token maps directly to its single id."""
    data, offsets = flatten_bytes(pieces)
    symbols = vocabulary.byte_ids[0][data]
    last_positions = offsets[1:] - 1
    symbols[last_positions] = vocabulary.byte_ids[1][data[last_positions]]
    for piece_index in np.flatnonzero(data[offsets[:-1]] == ord(ADDED_TOKEN_MARKER)):
        start, end = offsets[piece_index : piece_index + 2]
        symbols[start], symbols[start + 1 : end] = (
            int(data[start + 1 : end].tobytes()),
            _DELETED,
        )
    symbols = PairIndex(symbols, offsets, vocabulary.merges).merge_all()
    return to_list_array(
        symbols[symbols != _DELETED],
        lengths_to_offsets(segment_sums(symbols != _DELETED, offsets)),
    )


def _gather_ids(ids: pa.ListArray, indices, offsets: np.ndarray) -> pa.ListArray:
    """Gather the lists in `ids` at `indices` and concatenate them within each segment."""
    gathered = ids.take(indices)
    return to_list_array(gathered.flatten(), gathered.offsets.to_numpy()[offsets])


def _encode_pretokenized(vocabulary: Vocabulary, pieces: pa.ListArray) -> pa.ListArray:
    """Return the token ids of texts that are already split into pieces."""
    dict_array = pieces.flatten().dictionary_encode()
    return _gather_ids(
        _encode_pieces(vocabulary, dict_array.dictionary),
        dict_array.indices,
        get_list_offsets(pieces),
    )


def _pretokenize(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        map(vocabulary.splitter(), texts.fill_null("").to_pylist()),
        pa.list_(pa.binary()),
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode a slice of texts as lists of token ids."""
    if not vocabulary.by_words:
        return _encode_pretokenized(vocabulary, _pretokenize(vocabulary, texts))
    words = dictionary_encode_words(texts)
    is_plain = pc.match_substring_regex(words.distinct, PLAIN_WORD_PATTERN)
    for token in vocabulary.added:
        is_plain = pc.and_not(is_plain, pc.match_substring(words.distinct, token))
    is_plain = is_plain.to_numpy(zero_copy_only=False)
    pieces = [
        split_plain_words(words.distinct.filter(is_plain)),
        _pretokenize(vocabulary, words.distinct.filter(~is_plain)),
    ]
    ids = _encode_pretokenized(vocabulary, pa.concat_arrays(pieces))
    code_to_index = (
        np.where(
            is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
        ).astype(np.int32)
        - 1
    )
    return _gather_ids(ids, code_to_index[words.codes], words.bounds)


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode a slice of token id lists to texts."""
    id_to_token = pa.array([*vocabulary.tokens, None], pa.string())
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = id_to_token.take(
        np.where(
            (flat_ids >= 0) & (flat_ids < len(id_to_token)),
            flat_ids,
            len(id_to_token) - 1,
        )
    )
    offsets = get_list_offsets(ids)
    if tokens.null_count:
        offsets = lengths_to_offsets(
            segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
        )
        tokens = tokens.drop_null()
    if not vocabulary.has_decoder:
        return pc.binary_join(to_list_array(tokens, offsets), " ")
    decoder = Tokenizer.from_str(vocabulary.steps).decoder
    return pa.array(
        [
            decoder.decode(tokens[start:end].to_pylist())
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
