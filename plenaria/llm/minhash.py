"""Compute shingle sets and b-bit MinHash sketches (Li and König, 2010) for Arrow arrays of texts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plenaria.llm.batches import (
    to_binary_array,
    hash_strings,
    offsets,
    concat_ranges,
    split_words,
    segment_sums,
    to_utf8_buffer,
)

MatchFn = Callable[[int, np.ndarray], np.ndarray]

_SHINGLES_PER_STEP = 512


class MinHasher:
    """Computes b-bit MinHash signatures and LSH band hashes.

    For a pair with Jaccard similarity ``threshold``, LSH banding and the similarity estimate each have a false negative
    rate of at most ``miss_rate``.

    Shingles are stored as 64-bit hashes. Each band is a hash of ``band_rows`` full MinHash values. The signature keeps
    only the low ``bits`` of each value, packed into bit planes, so that one XOR and one popcount compare 64 values.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        bits: int = 2,
        band_rows: int = 6,
        miss_rate: float = 1e-6,
        seed: int = 0,
    ):
        if not 0 < threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        self.threshold = Fraction(str(threshold))
        self.bits = bits
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(threshold**band_rows))
        )
        self.hashes = self.bands * band_rows
        rng = np.random.default_rng(seed)
        self._by_place, self._by_hash = (
            rng.integers(1 << 64, size=size, dtype=np.uint64) | 1
            for size in (shingle_words, self.hashes)
        )
        self._chance = 0.5**bits
        match_probability = self._chance + (1 - self._chance) * threshold
        self.lowest_plausible = self._corrected(
            _binomial_quantile(self.hashes, match_probability, miss_rate)
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A text shorter than the shingle size has a single shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        shingle_size = len(self._by_place)
        starts = offsets(words.counts + shingle_size - 1)
        padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = hash_strings(
            words.distinct
        )[words.codes]
        shingles = _mix64(
            sum(
                padded_hashes[position : position + starts[-1]] * factor
                for position, factor in enumerate(self._by_place)
            )
        )
        for start, count in zip(starts.tolist(), words.counts.tolist()):
            sorted_shingles = np.sort(
                shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
            )
            yield np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return ``n_shingles, fingerprint, signature, bands`` for each text.

        Identical shingle sets have the same 128-bit fingerprint.
        """
        shingle_sets = list(self.shingle_sets(texts))
        minhashes = self._minima(shingle_sets)
        bands = _mix64(
            (minhashes * self._by_hash)
            .reshape(len(shingle_sets), self.bands, -1)
            .sum(axis=2)
        ).view(np.int64)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                (
                    xxhash.xxh3_128_digest(shingle_set.tobytes())
                    for shingle_set in shingle_sets
                ),
                pa.binary(),
            ),
            "signature": self._signatures(minhashes),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * self.bands, bands.ravel()
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def spell_out(self, texts: pa.Array) -> pa.Array:
        """Return ``signature, shingles`` for each text, with the full shingle set serialized as binary."""
        shingle_sets = list(self.shingle_sets(texts))
        shingles = pa.array(
            (shingle_set.tobytes() for shingle_set in shingle_sets), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [self._signatures(self._minima(shingle_sets)), shingles],
            ["signature", "shingles"],
        )

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        """Return the shingle hashes of each text as a list of signed 64-bit integers."""
        return pa.array(
            (shingle_set.view(np.int64) for shingle_set in self.shingle_sets(texts)),
            pa.list_(pa.int64()),
        )

    def estimator(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that uses ``signature`` to estimate the Jaccard similarity of one row to several others."""
        bit_planes = (
            to_utf8_buffer(batch["signature"])[0]
            .view(np.uint64)
            .reshape(len(batch), self.bits, -1)
        )

        def estimate_similarity(query: int, candidates: np.ndarray) -> np.ndarray:
            mismatches = np.bitwise_or.reduce(
                bit_planes[candidates] ^ bit_planes[query], axis=1
            )
            return self._corrected(
                self.hashes - np.bitwise_count(mismatches).sum(axis=1)
            )

        return estimate_similarity

    def plausible(self, batch: pa.RecordBatch) -> MatchFn:
        """Return a match function that accepts pairs whose estimated similarity is within tolerance of the threshold or above it."""
        estimate_similarity = self.estimator(batch)
        return (
            lambda query, candidates: estimate_similarity(query, candidates)
            >= self.lowest_plausible
        )

    def confirmed(self, batch: pa.RecordBatch) -> MatchFn:
        """Return a match function that prefilters by estimate, then checks the exact Jaccard similarity of ``shingles``."""
        prefilter, (data, bounds) = self.plausible(batch), to_utf8_buffer(
            batch["shingles"]
        )
        shingles = data.view(np.uint64)
        starts = bounds[:-1] // 8
        sizes = np.diff(bounds).astype(np.int64) // 8

        def meets_threshold(
            intersection_size: np.ndarray, total_size: np.ndarray
        ) -> np.ndarray:
            return (
                intersection_size * self.threshold.denominator
                >= (total_size - intersection_size) * self.threshold.numerator
            )

        def match(query: int, candidates: np.ndarray) -> np.ndarray:
            is_match = prefilter(query, candidates) & meets_threshold(
                np.minimum(sizes[candidates], sizes[query]),
                sizes[candidates] + sizes[query],
            )
            query_shingles = shingles[starts[query] : starts[query] + sizes[query]]
            to_verify = candidates[is_match]
            if len(to_verify):
                candidate_shingles = shingles[
                    concat_ranges(starts[to_verify], sizes[to_verify])
                ]
                intersection_size = segment_sums(
                    query_shingles.take(
                        np.searchsorted(query_shingles, candidate_shingles), mode="clip"
                    )
                    == candidate_shingles,
                    sizes[to_verify],
                )
                is_match[is_match.nonzero()] = meets_threshold(
                    intersection_size, sizes[to_verify] + len(query_shingles)
                )
            return is_match

        return match

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate Jaccard similarity from the number of matching MinHash values, correcting for low-bit collisions."""
        return (num_matches / self.hashes - self._chance) / (1 - self._chance)

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum 32-bit multiply-shift hash of each set under each hash function."""
        minhashes = np.full(
            (len(shingle_sets), self.hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for running_min, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                hashed = (
                    self._by_hash[:, None]
                    * shingles[start : start + _SHINGLES_PER_STEP]
                )
                np.minimum(running_min, hashed.min(axis=1), out=running_min)
        return minhashes >> 32

    def _signatures(self, minhashes: np.ndarray) -> pa.Array:
        padded = np.pad(minhashes.astype(np.uint32), ((0, 0), (0, -self.hashes % 64)))
        bit_planes = np.stack(
            [
                np.packbits((padded >> bit & 1).astype(bool), axis=1)
                for bit in range(self.bits)
            ],
            axis=1,
        )
        return to_binary_array(
            bit_planes, np.arange(len(minhashes) + 1) * bit_planes[0].size
        )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that breaks linear relationships among the inputs."""
    values = (values ^ values >> 31) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= tail_prob`` for ``X ~ Binomial(trials, success_prob)``."""
    log_pmf = (
        math.log(math.comb(trials, k))
        + k * math.log(success_prob)
        + (trials - k) * math.log1p(-success_prob)
        for k in range(trials + 1)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(map(math.exp, log_pmf)))
