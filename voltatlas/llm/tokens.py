"""Tokenize full documents with a pretrained tokenizer from the ``tokenizers`` library.

Most words in a corpus are repeats. A byte-level tokenizer never merges across word boundaries, so texts are
split at those boundaries and each task encodes each distinct piece only once. The token ids are identical
to those from encoding the full text. Other tokenizer types encode texts without splitting.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from voltatlas.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_text_chunks,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits the piece cache to about 80 MB per task.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_BYTES = 40
# Latin, Greek and Cyrillic letters that are classified the same way in all Unicode versions.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"


class Encoder:
    """Encodes texts as token ids followed by ``end_id``. Created on the driver and used on executors.

    ``tokenizer_file`` defaults to `DEFAULT_TOKENIZER` in the directory given by ``TOKENIZER_DIR``.
    Its contents are broadcast, so executors don't need the file.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | None = None, end_id: int = 0
    ):
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = path.read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._wordwise = _never_merges_across_words(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with the concatenated token ids of its ``text`` and the row offsets into them."""
        piece_encoder = None
        for chunk in iter_text_chunks(batches):
            piece_encoder = piece_encoder or _PieceEncoder(
                self._definition.value, self._wordwise
            )
            data, text_bounds = flatten_bytes(chunk["text"])
            is_boundary = (
                _word_end_mask(data)
                if self._wordwise
                else np.zeros(len(data) + 1, bool)
            )
            is_boundary[text_bounds] = True
            piece_bounds = np.flatnonzero(is_boundary)
            pieces = to_binary_array(data, piece_bounds).dictionary_encode()
            id_bytes, id_bounds = flatten_bytes(
                piece_encoder.encode(pieces.dictionary).take(pieces.indices)
            )
            bounds = id_bounds[np.searchsorted(piece_bounds, text_bounds)] // 4
            yield chunk, np.insert(
                id_bytes.view(np.uint32), bounds[1:], self.end_id
            ), bounds + np.arange(len(bounds))


class _PieceEncoder:
    """Encodes pieces of text and caches the token ids of short pieces."""

    def __init__(self, definition: str, wordwise: bool):
        # Spark already runs one task per core, so tokenizer parallelism isn't needed.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = wordwise
        self._known: dict[bytes, bytes] = {}

        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit("\n")
        vocabulary = self._merger.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
        non_printable = [
            byte
            for byte in range(256)
            if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
        ]
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[non_printable] = 0x100 + np.arange(len(non_printable))
        self._spelling[ord("\n")] = ord("\n")

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed into a binary value."""
        texts = pieces.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, texts), object, len(texts))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        is_word = pc.match_substring_regex(
            pieces.take(cache_misses).view(pa.string()), _SINGLE_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._wordwise
        encoded[cache_misses[is_word]] = self._encode_words(
            texts[cache_misses[is_word]].tolist()
        )
        encoded[cache_misses[~is_word]] = self._encode_texts(
            texts[cache_misses[~is_word]].tolist()
        )

        if len(self._known) > _MAX_CACHE_ENTRIES:
            self._known.clear()
        cacheable = cache_misses[
            pc.binary_length(pieces).to_numpy()[cache_misses] <= _MAX_CACHED_PIECE_BYTES
        ]
        self._known.update(zip(texts[cacheable], encoded[cacheable], strict=True))
        return pa.array(encoded, pa.large_binary())

    def _encode_texts(self, texts: list[bytes]) -> np.ndarray:
        ids, counts = _ids_of(
            self._tokenizer, [text.decode(errors="replace") for text in texts]
        )
        return to_binary_array(ids, lengths_to_offsets(counts)).to_numpy(
            zero_copy_only=False
        )

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        """Encode single words, bypassing the pre-tokenizer, which wouldn't split them but dominates runtime."""
        lines = (
            np.frombuffer(b"\n".join(batch), np.uint8) for batch in batched(words, 32)
        )
        ids, _ = _ids_of(
            self._merger,
            [self._spelling[line].tobytes().decode("utf-16-le") for line in lines],
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return to_binary_array(ids, bounds).to_numpy(zero_copy_only=False)


def _ids_of(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, list[int]]:
    ids_per_text = [
        encoding.ids
        for batch in batched(texts, 64)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), list(
        map(len, ids_per_text)
    )


def _never_merges_across_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
        for token in definition["added_tokens"]
    )
    return bool(
        is_byte_level and not definition["normalizer"] and not has_cross_word_tokens
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: spaces and newlines after a visible character, and periods and commas after a letter."""
    positions = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    positions = positions[np.searchsorted(positions, 3) :]
    last = data[positions - 1]
    second_last = data[positions - 2]
    third_last = data[positions - 3]
    # In UTF-8, non-ASCII whitespace has lead byte C2, E1, E2 or E3; C3 covers Latin letters and two math symbols.
    follows_visible = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    follows_letter = ((last | 0x20) - ord("a") < 26) | (
        (second_last == 0xC3) & (last | 0x20 != 0xB7)
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[positions] = follows_letter | (
        follows_visible & (data[positions] <= ord(" "))
    )
    return is_word_end
