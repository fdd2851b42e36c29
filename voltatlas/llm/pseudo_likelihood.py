"""Score document fluency with masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context by a `window_network`, and the
log-probabilities are summed. Tokens are lower-case words and punctuation marks. Each frequent word has its
own id. All rare words share one id, whose probability is split by their counts in the whole corpus:

    P(word | rare) = (word count + unseen_weight * P(spelling)) / (total rare word count + unseen_weight)

``unseen_weight`` is the pseudo-count for unseen words. These are scored by spelling alone, so gibberish scores low.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltatlas.llm import window_network as network
from voltatlas.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    iter_text_chunks,
)
from voltatlas.llm.corpus import select_id_and_text
from voltatlas.llm.salting import salted_join
from voltatlas.llm.words import TokenizedTexts, split_words
from voltatlas.operators.sizing import (
    is_small,
    get_small_input_bytes,
    get_source_bytes,
    get_task_row_limit,
)
from voltatlas.storage.scratch import materialize, staged

_RARE_WORD_ID = 0
# Longer words are treated as rare regardless of frequency, which bounds the size of the vocabulary.
_MAX_WORD_BYTES = 40
# Weights are averaged in blocks with a two-stage aggregation, so no single task has to sum every update.
_WEIGHTS_PER_BLOCK = 2**10
_TASKS_PER_SUM = 1024


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: the ``vocabulary`` (ids start at 1) and the network ``weights``.

    ``rare_words`` is a materialized table of each out-of-vocabulary ``word`` and its count, ``uses``.
    It is removed before the model is sent to tasks.
    """

    vocabulary: pa.Array
    weights: network.Weights
    rare_words: DataFrame | None = None

    def lay_out(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, padded so no context window spans two texts, and the word positions."""
        context_radius = network.get_context_radius(self.weights)
        ids = (
            pc.index_in(words.spellings, self.vocabulary)
            .fill_null(_RARE_WORD_ID - 1)
            .to_numpy()
            + 1
        )
        positions = np.arange(len(words.codes)) + context_radius * (
            segment_ids(words.counts) + 1
        )
        tokens = np.full(
            len(positions) + context_radius * (len(words.counts) + 1),
            network.PADDING_ID,
            np.int32,
        )
        tokens[positions] = ids[words.codes]
        return tokens, positions

    def log_likelihoods(self, words: TokenizedTexts) -> np.ndarray:
        """Return the pseudo-log-likelihood of each text, treating every rare word as unseen."""
        return self.figures(words)["spelled"]

    def figures(self, words: TokenizedTexts) -> dict[str, np.ndarray | pa.Array]:
        """Compute the ``n_tokens``, ``n_rare``, ``spelled`` and ``rare`` statistics for each text.

        ``spelled`` is the log-likelihood with the ``n_rare`` rare tokens scored by spelling. ``rare`` lists each
        rare ``word``, its count in the text (``times``) and its spelling log-probability (``spelling``).
        """
        tokens, positions = self.lay_out(words)
        text_idx = segment_ids(words.counts)
        rare_idx = np.flatnonzero(tokens.take(positions) == _RARE_WORD_ID)
        # Deduplicate the spellings, which repeat when words differ only in case.
        encoded = words.spellings.take(words.codes[rare_idx]).dictionary_encode()
        spellings = encoded.dictionary
        codes = encoded.indices.to_numpy()
        spelling_log_probs = self._spelling_log_probabilities(spellings)
        log_probs = network.log_probabilities(self.weights, tokens, positions).astype(
            np.float64
        )
        log_probs[rare_idx] += spelling_log_probs[codes]

        pairs, pair_counts = np.unique(
            text_idx[rare_idx] * len(spellings) + codes, return_counts=True
        )
        pair_text_idx, pair_codes = np.divmod(pairs, len(spellings))
        rare_entries = pa.StructArray.from_arrays(
            [spellings.take(pair_codes), pair_counts, spelling_log_probs[pair_codes]],
            ["word", "times", "spelling"],
        )
        offsets = lengths_to_offsets(
            np.bincount(pair_text_idx, minlength=len(words.counts))
        ).astype(np.int32)
        return {
            "n_tokens": words.counts,
            "n_rare": np.bincount(text_idx[rare_idx], minlength=len(words.counts)),
            "spelled": np.bincount(text_idx, log_probs, len(words.counts)).astype(
                np.float64
            ),
            "rare": pa.ListArray.from_arrays(offsets, rare_entries),
        }

    def _spelling_log_probabilities(self, spellings: pa.Array) -> np.ndarray:
        log_probs, (data, offsets) = self._byte_log_probabilities, flatten_bytes(
            spellings
        )
        return np.add.reduceat(log_probs.take(data), offsets[:-1]) + log_probs[-1]

    @cached_property
    def _byte_log_probabilities(self) -> np.ndarray:
        """Log-probabilities of each byte and the end-of-word marker, estimated from the vocabulary."""
        counts = (
            np.append(
                np.bincount(flatten_bytes(self.vocabulary)[0], minlength=256),
                len(self.vocabulary),
            )
            + 1
        )
        return np.log(counts / counts.sum())


def train_masked_model(
    documents: DataFrame,
    context_radius: int = 2,
    mask_rate: float = 1.0,
    stages: int = 3,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedModel:
    """Build a vocabulary and train on all ``documents``, with ``context_radius`` tokens of context on each side.

    Each epoch masks every token in turn, or a random fraction of them if ``mask_rate`` is below 1. It processes the
    documents in ``stages``: every task trains on its partition from the same weights, and the results are averaged.
    """
    texts = select_id_and_text(documents)
    vocabulary, frequencies, rare_words = _count_words(texts)
    model = MaskedModel(
        vocabulary, network.initial_weights(frequencies, context_radius, seed)
    )
    for step in range(stages * epochs):
        stage_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), stages) == step % stages
        )
        model = replace(
            model,
            weights=_train_and_average(stage_texts, model, mask_rate, (seed, step)),
        )
    return replace(model, rare_words=rare_words)


def score_pseudo_likelihood(
    documents: DataFrame, model: MaskedModel, trained_on: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row's full text.

    Lower perplexity means more fluent text. Null and blank texts have no tokens, a log-likelihood of 0
    and a null perplexity. Ids are only passed through, so they may be null or duplicated.

    Set ``trained_on`` if the model was trained on these documents. Each row's own occurrences are then
    subtracted from the rare word counts (leave-one-out), so gibberish can't inflate its own score.
    """
    task_model = replace(model, rare_words=None)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **task_model.figures(split_words(chunk["text"])),
                }
            )

    rare_type = "array<struct<word: string, times: bigint, spelling: double>>"
    schema = f"doc_id bigint, n_tokens bigint, n_rare bigint, spelled double, rare {rare_type}"
    base_scores = select_id_and_text(documents).mapInArrow(score_batches, schema)
    texts = materialize(base_scores.withColumn("key", F.monotonically_increasing_id()))
    corrected = texts.join(
        _rare_word_corrections(texts, model.rare_words, trained_on), "key"
    )
    scored = corrected.select(
        "doc_id",
        "n_tokens",
        (F.col("spelled") + F.col("correction")).alias("log_likelihood"),
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _rare_word_corrections(
    texts: DataFrame, rare_words: DataFrame, trained_on: bool
) -> DataFrame:
    """Return the ``correction`` from spelling-only to count-based scores per ``key`` of the materialized ``texts``."""
    summary = rare_words.agg(
        F.sum("uses"), F.count_if(F.col("uses") == 1), F.max("uses")
    )
    total_count, num_singletons, max_count = (value or 0 for value in summary.first())
    unseen_weight = F.lit(1.0 + num_singletons)

    occurrences = texts.select("key", F.inline("rare"))
    # When scoring the training set, a word with a count of 1 can't occur in any other document.
    word_counts = rare_words.filter(F.col("uses") > 1) if trained_on else rare_words
    if trained_on and _can_use_hash_join(rare_words, max_count):
        with_counts = occurrences.join(word_counts.hint("shuffle_hash"), "word")
    else:
        with_counts = salted_join(
            occurrences, word_counts, "word", F.xxhash64("key", "word")
        )
    adjusted_count = F.col("uses") - (F.col("times") if trained_on else 0)
    log_odds = F.log(adjusted_count / unseen_weight) - F.col("spelling")
    # Numerically stable log(1 + odds), which avoids overflow for very long words.
    gain = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    gains = (
        with_counts.filter(adjusted_count > 0)
        .groupBy("key")
        .agg(F.sum(F.col("times") * gain).alias("gain"))
    )

    num_rare = F.col("n_rare")
    unseen_prob = unseen_weight / (
        unseen_weight + total_count - (num_rare if trained_on else 0)
    )
    joined = texts.select("key", (num_rare * F.log(unseen_prob)).alias("cost")).join(
        gains, "key", "left"
    )
    return joined.select(
        "key", (F.col("cost") + F.coalesce("gain", F.lit(0.0))).alias("correction")
    )


def _can_use_hash_join(rare_words: DataFrame, max_count: int) -> bool:
    """Return whether ``rare_words`` can be joined to its source texts with an unsalted shuffle hash join.

    The table must be too large to broadcast, have no hot words, and be small enough per partition for one task.
    """
    spark = rare_words.sparkSession
    partition_bytes = get_source_bytes(rare_words) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        max_count <= get_task_row_limit(spark)
        and partition_bytes <= get_small_input_bytes(spark)
        and not is_small(rare_words)
    )


def _count_words(texts: DataFrame) -> tuple[pa.Array, np.ndarray, DataFrame]:
    """Return the most frequent words, the frequency of each id, and a materialized table of all other word counts."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            yield pa.record_batch(
                {"word": words.spellings, "uses": np.bincount(words.codes)}
            )

    is_short = F.octet_length("word") <= _MAX_WORD_BYTES
    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word string, uses bigint"
    )
    with staged(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    ) as word_counts:
        # Use a histogram to filter out words too rare for the vocabulary before the single-task top-k.
        log2_bucket = F.floor(F.log2("uses")).alias("octave")
        histogram = (
            word_counts.groupBy(log2_bucket)
            .agg(F.min("uses"), F.count_if(is_short), F.sum("uses"))
            .collect()
        )
        total_count = num_candidates = min_count = 0
        for _, bucket_min, num_words, counts in sorted(histogram, reverse=True):
            if num_candidates < network.VOCABULARY_SIZE:
                min_count, num_candidates = bucket_min, num_candidates + num_words
            total_count += counts
        by_frequency = word_counts.filter(
            is_short & (F.col("uses") >= min_count)
        ).orderBy(F.desc("uses"), "word")
        top_words = by_frequency.limit(network.VOCABULARY_SIZE - 1).toArrow()
        vocabulary = texts.sparkSession.createDataFrame(top_words.select(["word"]))
        rare_words = materialize(
            word_counts.join(F.broadcast(vocabulary), "word", "left_anti")
        )
    frequencies = np.full(network.VOCABULARY_SIZE, 1e-6)
    frequencies[1 : len(top_words) + 1] = counts = top_words["uses"].to_numpy()
    # The number of singletons estimates the frequency of unseen words (Good-Turing).
    frequencies[_RARE_WORD_ID] = 1 + total_count - counts.sum() + (counts == 1).sum()
    return top_words["word"].combine_chunks().cast(pa.string()), frequencies, rare_words


def _train_and_average(
    texts: DataFrame, model: MaskedModel, mask_rate: float, seed: tuple
) -> network.Weights:
    """Train one stage and return the new weights, averaging the task updates weighted by masked token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = model.weights.flat()
        weights = model.weights.shaped(initial)
        squared_grads = model.weights.shaped(0 * initial)
        num_masked = 0
        for chunk in iter_text_chunks(batches):
            tokens, positions = model.lay_out(split_words(chunk["text"]))
            rng = np.random.default_rng([*seed, len(tokens)])
            masked = rng.permutation(positions[rng.random(len(positions)) < mask_rate])
            network.train(weights, squared_grads, tokens, masked)
            num_masked += len(masked)
        if num_masked:
            delta = np.append(weights.flat() - initial, np.float32(1)) * np.float32(
                num_masked
            )
            offsets = np.append(
                np.arange(0, len(delta), _WEIGHTS_PER_BLOCK), len(delta)
            )
            yield pa.record_batch(
                {
                    "block": np.arange(len(offsets) - 1),
                    "change": to_binary_array(delta, offsets),
                }
            )

    def sum_deltas(table: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(delta.as_buffer(), np.float32).astype(np.float64)
            for delta in table["change"]
        )
        return pa.table(
            {
                "block": table["block"][:1],
                "change": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "block bigint, change binary"
    deltas = texts.select("text").mapInArrow(train_partition, schema)
    grouped_deltas = deltas.withColumn(
        "group", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    partial_sums = grouped_deltas.groupBy("block", "group").applyInArrow(
        sum_deltas, schema
    )
    block_sums = (
        partial_sums.groupBy("block")
        .applyInArrow(sum_deltas, schema)
        .toArrow()
        .sort_by("block")
    )
    if not len(block_sums):
        return model.weights
    total = flatten_bytes(block_sums["change"].combine_chunks())[0].view(np.float32)
    return model.weights.shaped(model.weights.flat() + total[:-1] / total[-1])
