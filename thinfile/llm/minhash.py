"""Compute shingle sets, MinHash signatures and LSH bands, and compare bounded groups of candidates."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from thinfile.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from thinfile.llm.words import GOLDEN, tokenize_words, hash_words, mix64, window_hashes

# Shingles per chunk, sized to stay in the CPU cache while each permutation is applied in turn.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct ASCII-lowercased n-grams of `shingle_words` words. A
    shorter text has a single shingle made of all its words. Two texts match if the Jaccard similarity of their sets is
    at least `similarity`. Each band holds `band_rows` MinHash values, and the number of bands is chosen so that a pair
    exactly at the threshold is missed with probability below `miss_rate`.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def threshold(self) -> Fraction:
        """`similarity` as a fraction, so that floating-point error cannot reject a pair exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        band_miss_prob = 1 - self.similarity**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of equal MinHash values for a candidate pair. This filter adds at most 1% of `miss_rate`."""
        num_perm = self.bands * self.band_rows
        match_prob = self.similarity
        if match_prob == 1:
            return num_perm
        log_binomials = [math.log(math.comb(num_perm, k)) for k in range(num_perm + 1)]
        cdf = accumulate(
            math.exp(
                log_binomial
                + k * math.log(match_prob)
                + (num_perm - k) * math.log1p(-match_prob)
            )
            for k, log_binomial in enumerate(log_binomials)
        )
        return sum(tail_prob <= self.miss_rate / 100 for tail_prob in cdf)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = tokenize_words(pc.ascii_lower(texts))
        hashes = hash_words(words)
        shingles = window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
            else:
                sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set. Shingles are already hashed, so an odd multiplier suffices to permute them."""
        num_perm = self.bands * self.band_rows
        multipliers = mix64(
            np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN
        ).astype(np.uint32) | np.uint32(1)
        keys = np.concatenate([np.empty(0, np.uint64), *sets]).astype(
            np.uint32
        ) | np.uint32(1)
        set_ids = offsets_to_segment_ids(
            lengths_to_offsets([len(shingles) for shingles in sets])
        )
        min_hashes = np.full((len(sets), num_perm), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), _CHUNK_SIZE):
            chunk, run_starts = keys[start : start + _CHUNK_SIZE], find_run_starts(
                set_ids[start : start + _CHUNK_SIZE]
            )
            chunk_mins = np.array(
                [
                    np.minimum.reduceat(chunk * multiplier, run_starts)
                    for multiplier in multipliers
                ]
            )
            rows = set_ids[start + run_starts]
            min_hashes[rows] = np.minimum(min_hashes[rows], chunk_mins.T)
        return min_hashes

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a digest of its shingle set, and its LSH bucket for each band."""
        sets = self.shingle_sets(texts)
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(sets))
        for min_hashes in self.signatures(sets).reshape(-1, self.band_rows).T:
            buckets = mix64(buckets * GOLDEN + min_hashes)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=to_list_array(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        )

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's signature and full shingle set, serialized to bytes for `link`."""
        sets = self.shingle_sets(texts)
        return to_struct_array(
            signature=pa.array(
                [signature.tobytes() for signature in self.signatures(sets)],
                pa.binary(),
            ),
            shingles=pa.array([shingles.tobytes() for shingles in sets], pa.binary()),
        )

    def link(self, members: list[dict], min_matches: int) -> list[tuple[int, int]]:
        """Compare query members (`ask`) with target members (`answer`), by signature and then by exact Jaccard similarity.

        Returns a spanning forest of the matches as pairs of `component` labels, so there are fewer edges than members.
        """
        threshold = self.threshold
        labels, is_query, is_target = (
            np.array([row[name] for row in members])
            for name in ("component", "ask", "answer")
        )
        signatures = np.stack(
            [np.frombuffer(row["signature"], np.uint32) for row in members]
        )
        sizes = np.array([len(row["shingles"]) // 8 for row in members])
        offsets = lengths_to_offsets(sizes)
        encoded = pa.array(
            np.frombuffer(b"".join(row["shingles"] for row in members), np.uint64)
        ).dictionary_encode()
        codes, edges = encoded.indices.to_numpy(), []
        for query in np.flatnonzero(is_query):
            candidates = np.flatnonzero(is_target & (labels != labels[query]))
            candidates = candidates[
                (signatures[candidates] == signatures[query]).sum(axis=1) >= min_matches
            ]
            if not len(candidates):
                continue
            in_query = np.zeros(len(encoded.dictionary), np.int32)
            in_query[codes[offsets[query] : offsets[query + 1]]] = 1
            intersection = np.add.reduceat(in_query.take(codes), offsets[:-1])[
                candidates
            ].astype(np.int64)
            union = sizes[candidates] + sizes[query] - intersection
            matched_labels = np.unique(
                labels[
                    candidates[
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    ]
                ]
            )
            edges += [(int(labels[query]), label) for label in matched_labels.tolist()]
            labels[np.isin(labels, matched_labels)] = labels[query]
        return edges
