"""Mix sources by target weight, interleaving blocks so that the proportions hold throughout the output.

Each source's documents are reshuffled every epoch, concatenated, and split into fixed-size blocks. The
schedule assigns slot ``i`` to the source whose cumulative weight interval contains the ``i``-th van der Corput
point. A source's ``n``-th slot then receives its ``n``-th block. Any contiguous range of slots is within a few
blocks of its target counts, whereas the error of random sampling grows with the square root of those counts.

Sizes are measured in words delimited by ASCII whitespace. No dataset is collected to the driver, not even the
list of sources.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.llm.arrays import slice_by_text_size
from voltatlas.llm.corpus import join_selected_rows, row_key
from voltatlas.llm.ordering import uniform, with_exclusive_prefix_sum
from voltatlas.llm.salting import salted_join
from voltatlas.llm.words import count_words
from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.ordered import RowNumber, PrecedingSum, apply_window_functions
from voltatlas.storage.scratch import materialize

MAX_PASSES = 3
BLOCK_WORDS = 2048

# Number of leading bits used as the equi-join key when matching points to source intervals.
_JOIN_BITS = 16


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``source`` and ``size`` for each document, materialized for downstream steps.

    Null text has size 0, and a null source is treated as a regular source. Rows are deduplicated on id, source
    and text; rows that differ in source or text stay separate even if their ids are null or equal.
    """

    @F.arrow_udf("bigint")
    def count_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.int64([]),
                    *(count_words(texts[chunk]) for chunk in slice_by_text_size(texts)),
                ]
            )
        )

    sizes = documents.select(
        row_key("source").alias("key"),
        "doc_id",
        "source",
        count_words_udf("text").alias("size"),
    )
    return materialize(sizes.distinct())


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, null last."""
    sources = materialize(sizes.select("source").distinct())
    numbered = apply_window_functions(
        sources, [], [F.asc_nulls_last("source")], number=RowNumber()
    )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_passes: float = MAX_PASSES,
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, allocating ``fraction`` of all words by source ``weight``.

    Each target is capped at ``max_passes`` times the source size, and the excess is redistributed by weight.
    Sources without a positive weight get a target of 0. Sources listed more than once use their maximum weight.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_lookup(source_sizes, source_weights, ["source"]).withColumn(
            "cap", F.col("source_size") * max_passes
        )
    )

    # Water-filling: sources reach their caps in order of cap / weight. Treating any prefix as capped gives a
    # lower bound on the words per unit of weight for the rest, and the true value is the maximum of these bounds.
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.sum("weight")
    ).first()
    prefix_sums = apply_window_functions(
        sources.dropna(subset="weight"),
        [],
        [F.col("cap") / F.col("weight")],
        full_words=PrecedingSum("cap"),
        full_weight=PrecedingSum("weight"),
    )
    remaining_weight = F.greatest(
        F.lit(total_weight) - F.zeroifnull("full_weight"), "weight"
    )
    (words_per_weight,) = prefix_sums.agg(
        F.max((total_words * fraction - F.zeroifnull("full_words")) / remaining_weight)
    ).first()
    target = F.least(F.zeroifnull("weight") * (words_per_weight or 0.0), "cap")
    return sources.select("source", "source_size", target.alias("target"))


def schedule_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Assign slots to sources, returning ``slot``, ``source`` and a zero-based ``block`` index per source.

    The first 2 ** ``m`` points cover each multiple of 2 ** -``m`` once, so a source whose interval contains one
    multiple per required block gets exactly that many slots. Unassigned points leave gaps in the slot numbers.
    """
    quotas = targets.select(
        "source", F.ceil(_rounded_target() / block_words).alias("blocks")
    ).filter("blocks > 0")
    (total_blocks,) = quotas.agg(F.zeroifnull(F.sum("blocks"))).first()
    bits = max(1, (total_blocks - 1).bit_length())
    cell_shift = max(0, bits - _JOIN_BITS)

    prefix_sums = apply_window_functions(
        quotas, [], ["source"], before=PrecedingSum("blocks")
    )
    interval_start = F.zeroifnull("before")
    intervals = prefix_sums.select(
        "source",
        interval_start.alias("first"),
        (interval_start + F.col("blocks") - 1).alias("last"),
    )
    cells = F.explode(
        F.sequence(F.shiftright("first", cell_shift), F.shiftright("last", cell_shift))
    )
    slots = targets.sparkSession.range(2**bits).toDF("slot")
    points = slots.withColumn(
        "point",
        F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint"),
    )
    candidates = points.withColumn("cell", F.shiftright("point", cell_shift)).join(
        intervals.withColumn("cell", cells), "cell"
    )
    assigned = candidates.filter("point BETWEEN first AND last").select(
        "slot", "source"
    )
    return with_exclusive_prefix_sum(
        assigned, "block", F.lit(1), ["source"], F.col("slot") / 2**bits
    )


def mix(
    sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """Build the data mixture as document spans.

    Each span places ``length`` words of a document, beginning at word index ``start``, at ``offset`` in ``slot``.
    Rows also include the columns of ``sizes`` and the ``epoch`` number. Each source contributes its target
    rounded to the nearest word, so its last block may be partial and end mid-document. Documents of size 0
    produce no spans. The result is deterministic for the same documents and ``seed``, regardless of partitioning.
    """
    word_targets = targets.select(
        "source", "source_size", _rounded_target().alias("wanted")
    )
    eligible_docs = salted_join(
        sizes, word_targets, "source", F.xxhash64("key")
    ).filter("size > 0 AND wanted > 0")
    epochs = eligible_docs.withColumn(
        "epoch", F.explode(F.expr("sequence(0, (wanted - 1) DIV source_size)"))
    )
    random_sort_key = uniform("key", "epoch", F.lit(seed))
    with_offsets = with_exclusive_prefix_sum(
        epochs,
        "before",
        F.col("size"),
        ["source", "epoch"],
        random_sort_key,
        ties=["key"],
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("before")
    doc_end = F.least(doc_start + F.col("size"), "wanted")
    block_ids = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    doc_blocks = with_offsets.filter(doc_start < doc_end).withColumn(
        "block", F.explode(block_ids)
    )
    scheduled = join_lookup(
        doc_blocks, schedule_blocks(targets, block_words), ["source", "block"]
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    return scheduled.select(
        "slot",
        (span_start - block_start).alias("offset"),
        *sizes.columns,
        "epoch",
        (span_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_words) - span_start).alias("length"),
    ).dropna(subset="slot")


def select_mixed_documents(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the full rows of ``documents``, repeated once for each time `mix` samples them.

    Each source has at most one truncated document, which is included only if the sampled part covers its midpoint.
    """
    midpoint_spans = spans.filter("size DIV 2 BETWEEN start AND start + length - 1")
    repeat_counts = midpoint_spans.groupBy("key").agg(
        F.count("*").cast("int").alias("times")
    )
    selected = join_selected_rows(documents, row_key("source"), repeat_counts)
    return selected.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )


def _rounded_target() -> Column:
    return F.round("target").cast("bigint")
