"""Toxicity detection using positive-unlabelled (PU) learning, with moderator-confirmed documents as positives."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    iter_text_chunks,
    slice_by_text_size,
)
from voltatlas.llm.corpus import select_id_and_text
from voltatlas.llm.cue_model import (
    CueModel,
    CueOccurrences,
    fit_weights,
    hash_candidate_cues,
    find_cue_occurrences,
    count_cue_frequencies,
    select_significant_cues,
)
from voltatlas.llm.ordering import bounded_sample
from voltatlas.llm.words import split_words
from voltatlas.storage.scratch import staged

THRESHOLD = 0.5

# Limits on the candidate cues tested against the unlabelled texts, and on those selected for the model.
_MAX_CANDIDATES = 2**18
_MAX_CUES = 2**11
_CUE_COUNT_COLUMNS = ["cue", "texts", "mentions"]


def estimate_class_prior(labels: DataFrame) -> float:
    """Return the fraction of non-null labels with ``toxic`` = 1, or 0 if none. Assumes randomly sampled reviews."""
    return labels.agg(
        F.zeroifnull(F.avg((F.col("toxic") == 1).cast("double")))
    ).first()[0]


def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
) -> CueModel:
    """Train with the ``documents`` whose ``doc_id`` is in ``confirmed`` as positives and all documents as unlabelled.

    ``prior`` is the fraction of toxic documents. No document is treated as a known negative. The model is fitted
    on the full texts of at most ``max_positives`` and ``max_unlabelled`` documents, sampled by a hash of their id.
    Duplicate ids count once and null ids are ignored. Without positives, the model flags nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The class prior is a share from 0 to 1.")
    ids = documents.select("doc_id").dropna().distinct()
    positives = _sample_with_role(
        ids.join(confirmed.select("doc_id"), "doc_id", "left_semi"),
        max_positives,
        "positive",
    )
    sampled_ids = positives.unionByName(
        _sample_with_role(ids, max_unlabelled, "unlabelled"), allowMissingColumns=True
    )
    roles = sampled_ids.groupBy("doc_id").agg(
        *[(F.count(role) > 0).alias(role) for role in ("positive", "unlabelled")]
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(roles), "doc_id")
    num_partitions = min(documents.sparkSession.sparkContext.defaultParallelism, 64)
    deduplicated = (
        sample.repartition(num_partitions, "doc_id")
        .groupBy(*roles.columns)
        .agg(F.max("text").alias("text"))
    )
    with staged(deduplicated) as texts:
        positives, unlabelled = texts.agg(
            F.count_if("positive"), F.count_if("unlabelled")
        ).first()
        if not positives or not prior:
            return CueModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
        # Cap the prior: if every reviewed document were toxic, there would be no negative class to learn.
        prior = min(prior, 0.99)
        candidates, positive_counts = _find_frequent_cues(texts.filter("positive"))
        unlabelled_counts = _count_cues(texts.filter("unlabelled"), candidates)
        selected, significance = select_significant_cues(
            positive_counts, positives, unlabelled_counts, unlabelled, prior, _MAX_CUES
        )
        return fit_weights(
            candidates[selected],
            significance,
            *_collect_occurrences_by_role(texts, candidates[selected]),
            prior,
        )


def score_toxicity(documents: DataFrame, model: CueModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on that row's full text.

    Null and empty texts get the lowest score.
    """
    return select_id_and_text(documents).select(
        "doc_id", _score_column(model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: CueModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below ``threshold``, preserving all columns."""
    return documents.filter(_score_column(model) < threshold)


def _score_column(model: CueModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.scores(texts[row_slice])
                        for row_slice in slice_by_text_size(texts)
                    ),
                ]
            )
        )

    return toxicity("text")


def _sample_with_role(ids: DataFrame, max_rows: int, role: str) -> DataFrame:
    return bounded_sample(ids, "doc_id", max_rows).withColumn(role, F.lit(True))


def _find_frequent_cues(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent cues that occur in multiple texts, with their `count_cue_frequencies` totals."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            candidates = hash_candidate_cues(words)
            cues = pa.array(candidates[candidates != 0]).unique().to_numpy()
            yield pa.record_batch(
                [cues.view(np.int64), *count_cue_frequencies(words, cues)],
                _CUE_COUNT_COLUMNS,
            )

    repeated_cues = _aggregate_cue_counts(texts, count_partition).filter("texts > 1")
    cues, *counts = (
        repeated_cues.orderBy(F.desc("mentions"), "cue")
        .limit(_MAX_CANDIDATES)
        .toArrow()
        .columns
    )
    return cues.to_numpy().view(np.uint64), np.array(counts)


def _count_cues(texts: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Return the `count_cue_frequencies` totals for ``cues`` across ``texts``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(cues)), np.int64)
        for chunk in iter_text_chunks(batches):
            counts += count_cue_frequencies(split_words(chunk["text"]), cues)
        yield pa.record_batch(
            [np.flatnonzero(counts[0]), *counts[:, counts[0] > 0]], _CUE_COUNT_COLUMNS
        )

    cue_indices, *counts = map(
        np.array, _aggregate_cue_counts(texts, count_partition).toArrow().columns
    )
    return np.array([np.bincount(cue_indices, row, len(cues)) for row in counts])


def _aggregate_cue_counts(texts: DataFrame, count_partition: Callable) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in _CUE_COUNT_COLUMNS)
    )
    return (
        partial_counts.groupBy("cue").sum("texts", "mentions").toDF(*_CUE_COUNT_COLUMNS)
    )


def _collect_occurrences_by_role(
    texts: DataFrame, cues: np.ndarray
) -> Iterator[CueOccurrences]:
    """Yield the occurrences of ``cues`` in the positive texts, then in the unlabelled texts."""

    def find_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            occurrences, _ = find_cue_occurrences(split_words(chunk["text"]), cues)
            bounds = lengths_to_offsets(
                np.bincount(occurrences.text, minlength=occurrences.texts)
            )
            yield chunk.drop_columns("text").append_column(
                "cues", pa.ListArray.from_arrays(bounds, occurrences.cue)
            )

    schema = f"{texts.drop('text').schema.toDDL()}, cues array<bigint>"
    occurrences = texts.mapInArrow(find_occurrences, schema).toArrow().sort_by("doc_id")
    for role in ("positive", "unlabelled"):
        cue_lists = occurrences["cues"].filter(occurrences[role]).combine_chunks()
        yield CueOccurrences(
            len(cue_lists),
            segment_ids(cue_lists.value_lengths().to_numpy()),
            cue_lists.flatten().to_numpy(),
        )
