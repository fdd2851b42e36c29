"""Finds the exact closest dictionary name by edit distance, without comparing all pairs.

Names within ``k`` edits of each other always share one of the signatures below, so an equi-join on
signatures finds every candidate pair, which is then verified with ``levenshtein`` on the full names.

* A name is split into ``k + 1`` segments. After ``k`` edits, at least one is intact and shifted by at most
  ``k`` positions (Li et al., "Pass-Join", 2011). When too many names share a segment, it is removed and
  the search is repeated on their remainders within that bucket.
* A name or remainder too short to split uses its variants with up to ``k`` deletions as signatures (Bocek
  et al., "Fast similarity search in large dictionaries", 2007). Longer strings would have too many variants.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.operators.sizing import with_join_hint, repartition_for_parallelism
from voltatlas.storage.scratch import materialize

_MIN_SEGMENT_LENGTH = 2
# Up to this bucket size, a name is compared directly with every dictionary name that shares its segment.
_MAX_NAMES_PER_SEGMENT = 8
# For short remainders, dozens of comparisons are cheaper than the shuffles of another iteration.
_LONGEST_SHORT_REST = 16
_MOST_NAMES_WITH_SHORT_REST = 64


def find_closest_names(
    names: DataFrame, dictionary: DataFrame, scope: Sequence[str], max_edits: int = 2
) -> DataFrame:
    """Match each name to the closest dictionary name with the same ``scope`` values, within ``max_edits``.

    Both inputs must have the ``scope`` columns and ``name``, without duplicates. The result adds ``closest``
    and ``edit_distance``, in code points. Ties go to the lexicographically smallest name.
    """
    pairs = generate_candidate_pairs(names, dictionary, scope, max_edits)
    scored = pairs.withColumn(
        "edit_distance", F.levenshtein("name", "closest", max_edits)
    )
    return (
        scored.filter("edit_distance >= 0")
        .groupBy(*scope, "name")
        .agg(F.min(F.struct("edit_distance", "closest")).alias("_best"))
        .select(*scope, "name", "_best.closest", "_best.edit_distance")
    )


def generate_candidate_pairs(
    names: DataFrame, dictionary: DataFrame, scope: Sequence[str], max_edits: int
) -> DataFrame:
    """Return distinct pairs of ``name`` and dictionary candidate ``closest``, including each name's best match.

    Internally, ``_rest`` is a name's unmatched remainder, ``_length`` is the length of the dictionary
    remainders it is matched against, and ``_bucket`` is a hash of everything matched so far.
    """
    bucket_expr = f"xxhash64({', '.join([*scope, '_length'])}) AS _bucket"
    lengths_expr = f"explode(sequence(length(name) - {max_edits}, length(name) + {max_edits})) AS _length"
    probes = (
        repartition_for_parallelism(names, *scope, "name")
        .selectExpr("*", lengths_expr)
        .selectExpr("*", "name AS _rest", bucket_expr)
    )
    entries = repartition_for_parallelism(dictionary, *scope, "name").selectExpr(
        "*", "length(name) AS _length", "name AS _rest", bucket_expr
    )
    is_short = F.col("_length") < _MIN_SEGMENT_LENGTH * (max_edits + 1)
    join_keys = ["_bucket", *scope]
    has_long_remainder = F.col("_length") > _LONGEST_SHORT_REST
    max_bucket_size = F.when(has_long_remainder, _MAX_NAMES_PER_SEGMENT).otherwise(
        _MOST_NAMES_WITH_SHORT_REST
    )
    within_max_edits = F.levenshtein("name", "closest", max_edits) >= 0
    is_candidate = F.when(
        has_long_remainder, _count_missing_ngrams() <= max_edits
    ).otherwise(within_max_edits)

    short_probes = []
    short_entries = []
    candidates = []
    while True:
        short_probes.append(probes.filter(is_short))
        short_entries.append(entries.filter(is_short))
        probes, entries = _explode_segments(
            probes.filter(~is_short), max_edits
        ), _explode_segments(entries.filter(~is_short), max_edits)
        entries = entries.filter("_shift = 0")
        oversized_buckets = materialize(
            entries.groupBy("_bucket", "_length")
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        small_bucket_entries = entries.join(
            with_join_hint(oversized_buckets), "_bucket", "left_anti"
        ).selectExpr(*join_keys, "name AS closest")
        candidates.append(
            probes.join(small_bucket_entries.hint("merge"), join_keys).filter(
                is_candidate
            )
        )
        if oversized_buckets.isEmpty():
            break
        remaining = (
            side.join(with_join_hint(oversized_buckets), "_bucket", "left_semi")
            for side in (probes, entries)
        )
        probes, entries = (materialize(side.drop("_shift")) for side in remaining)

    probes, entries = (
        reduce(DataFrame.unionByName, side) for side in (short_probes, short_entries)
    )
    # Names that differ only at the deleted positions need the same edits, so only the smallest can win the
    # tie-break. This bounds the entries per signature by the name's length, however dense the dictionary.
    variants = (
        _explode_deletion_variants(entries, max_edits)
        .repartition(*join_keys)
        .groupBy(*join_keys, "_origin")
    )
    min_entries = variants.agg(F.min("name").alias("closest"))
    candidates.append(
        _explode_deletion_variants(probes, max_edits).join(
            min_entries.hint("merge"), join_keys
        )
    )
    return reduce(
        DataFrame.union,
        (pairs.select(*scope, "name", "closest") for pairs in candidates),
    ).distinct()


def _count_missing_ngrams() -> Column:
    """Count the non-overlapping 4-grams of ``closest`` missing from ``name``, a lower bound on edit distance."""
    ngrams = F.regexp_extract_all("closest", F.lit("(?s).{4}"), 0)
    return F.size(F.filter(ngrams, lambda ngram: ~F.contains(F.col("name"), ngram)))


def _explode_deletion_variants(names: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per way to delete up to ``max_edits`` characters from ``_rest``; ``_origin`` encodes the positions."""
    variants = names.selectExpr("*", "1 AS _from", "0L AS _origin")
    passthrough_cols = "* EXCEPT (_rest, _from, _origin, _at)"
    for _ in range(max_edits):
        # Delete in ascending position order to avoid duplicate combinations. The position past the end is a no-op.
        variants = variants.selectExpr(
            "*", "explode(sequence(_from, length(_rest) + 1)) AS _at"
        ).selectExpr(
            passthrough_cols,
            "overlay(_rest, '', _at, 1) AS _rest",
            "_at AS _from",
            "_origin * 64 + _at AS _origin",
        )
    valid_variants = variants.filter(
        f"length(_rest) BETWEEN _length - {max_edits} AND _length"
    )
    return valid_variants.withColumn("_bucket", F.xxhash64("_bucket", "_rest"))


def _explode_segments(names: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per potentially intact segment, removing it from ``_rest`` and hashing it into ``_bucket``.

    At least one segment has no more edits than segments on each side of it, which bounds its shift.
    """
    num_segments = max_edits + 1
    start_expr = f"int(_length * _part DIV {num_segments})"
    return (
        names.selectExpr("*", f"explode(sequence(0, {max_edits})) AS _part")
        .selectExpr("*", "explode(sequence(-_part, _part)) AS _shift")
        .filter(f"abs(length(_rest) - _length - _shift) <= {max_edits} - _part")
        .selectExpr(
            "*",
            f"{start_expr} + _shift AS _start",
            f"int(_length * (_part + 1) DIV {num_segments}) - {start_expr} AS _size",
        )
        .selectExpr(
            "* EXCEPT (_length, _rest, _bucket, _part, _start, _size)",
            "xxhash64(_bucket, _part, substr(_rest, _start + 1, _size)) AS _bucket",
            "overlay(_rest, '', _start + 1, _size) AS _rest",
            "_length - _size AS _length",
        )
    )
