"""Remove boilerplate: lines that occur on many distinct sites, regardless of their frequency within a site.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches merge as partial aggregates, so even
the most common line produces only one small row per task. An exact distinct count is computed only for lines
whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.llm.corpus import wrap_rows_in_struct, row_key
from voltatlas.llm.salting import salted_join
from voltatlas.storage.scratch import materialize, staged

MIN_SITES = 8

# Estimates more than this many standard errors from the threshold skip the exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_mirrors: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return all rows of ``documents``, removing lines found on at least ``min_sites`` sites from ``text``.

    ``site`` is a column, or an expression such as the host of a URL. Lines are split on line feeds and
    compared by a 64-bit hash after trimming spaces, tabs and carriage returns. Blank lines are preserved.
    With ``keep_mirrors``, a document that would be reduced to blank lines is left unchanged: it is treated as
    a mirror rather than a templated page, so near-duplicate removal can still keep one copy of it.
    Lines that occur only in copies (documents with no line unique to their site) are then preserved too.

    Adds or replaces ``lines_removed``; all other columns are unchanged. Null text stays null, and text that
    is entirely boilerplate becomes empty unless ``keep_mirrors`` is set. Null sites count as one site.
    Duplicate rows and null ids get no special handling.
    """
    site = F.col(site) if isinstance(site, str) else site
    keyed_docs = documents.select(
        row_key().alias("key"), F.xxhash64(site).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "key", "site", F.posexplode_outer(F.split("text", "\n")).alias("place", "line")
    )
    occurrences = materialize(
        lines.withColumn("line", _line_hash(F.col("line"))).dropna(subset="line")
    )
    matches = salted_join(
        occurrences, find_cross_site_lines(occurrences, min_sites, sketch_bits), "line"
    )
    lines_to_remove = (
        salted_join(occurrences, _find_template_lines(occurrences, matches), "line")
        if keep_mirrors
        else matches
    )
    positions = lines_to_remove.groupBy("key").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    removals = materialize(
        positions.join(_find_mirror_documents(occurrences, matches), "key", "left_anti")
        if keep_mirrors
        else positions
    )

    text = F.col("row.text")
    joined = wrap_rows_in_struct(documents, row_key()).join(removals, "key", "left")
    cleaned = joined.withColumn("rest", _remove_lines_at(text, F.col("places")))
    should_replace = (
        F.col("rest").rlike(r"[^ \t\r\n]")
        if keep_mirrors
        else F.col("rest").isNotNull()
    )
    row = F.col("row").withField(
        "text", F.when(should_replace, F.col("rest")).otherwise(text)
    )
    row = row.withField(
        "lines_removed", F.when(should_replace, F.size("places")).otherwise(0)
    )
    return cleaned.select(row.alias("row")).select("row.*")


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs on at least ``min_sites`` distinct sites.

    Expects ``occurrences`` to be materialized and to have an integer ``site`` column.
    """
    margin = max(
        1, math.ceil(_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = occurrences.groupBy("line").agg(estimate.alias("sites"))
    with staged(
        approx_counts.filter(F.col("sites") >= min_sites - margin)
    ) as candidates:
        is_above_margin = F.col("sites") > min_sites + margin
        borderline = salted_join(
            occurrences, candidates.filter(~is_above_margin).select("line"), "line"
        )
        exact_counts = borderline.groupBy("line").agg(
            F.count_distinct("site").alias("sites")
        )
        return materialize(
            candidates.filter(is_above_margin)
            .union(exact_counts.filter(F.col("sites") >= min_sites))
            .select("line")
        )


def _find_template_lines(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each ``line`` in ``matches`` that shares a document with a line unique to one site."""
    lines = occurrences.groupBy("line").agg(
        (F.min("site") == F.max("site")).alias("is_own")
    )
    single_site_lines = salted_join(
        occurrences, materialize(lines.filter("is_own").select("line")), "line"
    )
    return materialize(
        matches.join(single_site_lines.select("key").distinct(), "key", "left_semi")
        .select("line")
        .distinct()
    )


def _find_mirror_documents(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``key`` of each document whose line ``occurrences`` are all in ``matches``."""
    signed_counts = occurrences.select("key", F.lit(1).alias("sign")).union(
        matches.select("key", F.lit(-1))
    )
    return materialize(
        signed_counts.groupBy("key")
        .agg(F.sum("sign").alias("others"))
        .filter("others = 0")
        .select("key")
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at the ascending ``positions`` from ``text``. Return null if ``positions`` is null.

    Positions are converted to a mask, since searching them for each line would be quadratic in a long mirrored text.
    """
    prev_positions = F.slice(F.array_prepend(positions, -1), 1, F.size(positions))
    gaps = F.zip_with(
        positions, prev_positions, lambda pos, prev_pos: pos - prev_pos - 1
    )
    mask_runs = F.transform(
        gaps, lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True)
    )
    retained_lines = F.zip_with(
        F.flatten(mask_runs),
        F.split(text, "\n"),
        lambda is_removed, line: F.when(~is_removed.eqNullSafe(True), line),
    )
    return F.array_join(retained_lines, "\n")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))
