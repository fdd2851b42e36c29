"""Tokenizes texts into dictionary-encoded lower-case words, so downstream work runs once per distinct word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltatlas.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    segment_ids,
    expand_ranges,
)

_SPACE, _LETTER, _MARK = range(3)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words of a batch of texts, as ``codes`` into ``spellings``, with word ``counts`` per text."""

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each spelling."""
        data, offsets = flatten_bytes(self.spellings)
        lane_counts = (np.diff(offsets) + 7) // 8
        word_ids = segment_ids(lane_counts)
        lane_ids = expand_ranges(0, lane_counts)
        starts = offsets[word_ids] + 8 * lane_ids
        values = _load_uint64(
            data, starts, np.minimum(offsets[word_ids + 1] - starts, 8)
        )
        return np.add.reduceat(
            mix64(values, lane_ids), lengths_to_offsets(lane_counts)[:-1]
        )

    def openings(self, prefix_len: int) -> np.ndarray:
        """Hash the first ``prefix_len`` bytes (at most 8) of each spelling; 0 if it is no longer than the prefix."""
        data, offsets = flatten_bytes(self.spellings)
        return mix64(_load_uint64(data, offsets[:-1], prefix_len), prefix_len) * (
            np.diff(offsets) > prefix_len
        )


def split_words(texts: pa.Array, marks_apart: bool = True) -> TokenizedTexts:
    """Split on ASCII whitespace. With ``marks_apart``, each ASCII punctuation mark is a separate token."""
    class_table = np.full(256, _LETTER, np.uint8)
    class_table[list(string.whitespace.encode())] = _SPACE
    class_table[list(string.punctuation.encode())] = _MARK if marks_apart else _LETTER

    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    in_word = byte_classes != _SPACE
    is_letter = byte_classes == _LETTER
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_letter[1:] & is_letter[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = to_binary_array(
        data[in_word], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    spellings = pc.utf8_lower(words.dictionary.view(pa.string()))
    return TokenizedTexts(
        spellings, words.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, delimited by ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(is_boundary[:-1] & ~is_space), offsets)
    )


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Pack the ``sizes`` bytes (1 to 8) at each start offset into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return sliding_view[starts] << np.asarray(64 - 8 * sizes).astype(np.uint64)
