"""Compact MinHash fingerprints for estimating the Jaccard similarity of two documents' shingle sets.

One permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once, assigns it to a bin by its upper
bits, and keeps the minimum per bin. Densification (Shrivastava, 2017) fills each empty bin from the first
non-empty bin in a random probe sequence that is specific to the bin and shared by all texts. Only the lowest
bits of each value are stored, as in b-bit minwise hashing (Li and Koenig, 2010).
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    expand_ranges,
    slice_by_text_size,
)
from voltatlas.llm.corpus import select_id_and_text
from voltatlas.llm.words import split_words

NEAR_DUPLICATE_THRESHOLD = 0.8

_EMPTY_BIN = np.uint64(2**64 - 1)
_PROBES_PER_BATCH = 2**20


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` values of ``bits`` bits each, over shingles of lowercased, whitespace-delimited words.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts map to the
    empty shingle, so they match each other and no other text.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins must fill whole 64-bit words."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers."""

        @F.arrow_udf("array<bigint>")
        def minhash(texts: pa.Array) -> pa.Array:
            width = self.bins * self.bits // 64
            packed = np.empty((len(texts), width), np.uint64)
            for chunk in slice_by_text_size(texts):
                packed[chunk] = self._pack(self.densify(self.bin_minima(texts[chunk])))
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * width, packed.ravel().view(np.int64)
            )

        return minhash(text)

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprints.

        The estimate is corrected for random collisions in the lowest bits of unrelated values.
        """
        low_bit_mask = sum(1 << bit_offset for bit_offset in range(0, 64, self.bits))
        signed_mask = F.lit(int.from_bytes(low_bit_mask.to_bytes(8), signed=True)).cast(
            "bigint"
        )

        def count_mismatched_bins(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, diff: acc.bitwiseOR(diff), shifted).bitwiseAND(
                    signed_mask
                )
            )

        num_mismatches = F.aggregate(
            F.zip_with(a, b, count_mismatched_bins), F.lit(0), operator.add
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def near_duplicates(
        self,
        a: Column | str,
        b: Column | str,
        threshold: float = NEAR_DUPLICATE_THRESHOLD,
    ) -> Column:
        """Check whether the estimated Jaccard similarity of two fingerprints is at least ``threshold``."""
        return self.likeness(a, b) >= threshold

    def bin_minima(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with the minimum shingle hash in each bin. Empty bins have all bits set."""
        words = split_words(texts, marks_apart=False)
        offsets = lengths_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[expand_ranges(offsets[:-1], words.counts)] = words.hashes()[words.codes]
        multipliers = mix64(np.arange(self.shingle_words)) | 1
        window_hashes = sum(
            padded[pos : pos + offsets[-1]] * multiplier
            for pos, multiplier in enumerate(multipliers)
        )

        shingle_counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        hashes = np.minimum(
            mix64(window_hashes[expand_ranges(offsets[:-1], shingle_counts)]),
            _EMPTY_BIN - 1,
        )
        minima = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            minima,
            segment_ids(shingle_counts) * self.bins + self._bin_of(hashes),
            hashes,
        )
        return minima.reshape(-1, self.bins)

    def densify(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin in the output of `bin_minima` from an originally non-empty bin."""
        dense, (text_idx, empty_bins), num_attempts = (
            minima.copy(),
            np.nonzero(minima == _EMPTY_BIN),
            0,
        )
        while len(text_idx):
            attempts = num_attempts + np.arange(
                max(1, min(num_attempts, _PROBES_PER_BATCH // len(text_idx)))
            )
            probe_bins = self._bin_of(mix64(np.arange(self.bins)[:, None], attempts))
            candidates = minima[text_idx[:, None], probe_bins[empty_bins]]
            values = candidates[
                np.arange(len(text_idx)), (candidates != _EMPTY_BIN).argmax(axis=1)
            ]
            # Salt with the destination bin so that low-bit collisions are independent across copies of a value.
            dense[text_idx, empty_bins] = mix64(values, empty_bins)
            text_idx = text_idx[values == _EMPTY_BIN]
            empty_bins = empty_bins[values == _EMPTY_BIN]
            num_attempts = num_attempts + len(attempts)
        return dense

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).astype(np.int64)

    def _pack(self, values: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            (values % 2**self.bits).reshape(len(values), -1, len(shifts)) << shifts,
            axis=2,
        )


def fingerprint_documents(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row. Ids are passed through and may be null or duplicated."""
    return select_id_and_text(documents).select(
        "doc_id", minhash.fingerprint("text").alias("fingerprint")
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
