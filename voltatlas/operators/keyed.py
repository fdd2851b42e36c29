"""Per-key row selection, lookups and upserts, implemented as aggregates and joins.

A window partitioned by key sends all rows of that key to one task. Partial aggregation reduces them before
the shuffle, and adaptive query execution splits skewed joins, so these operators tolerate any key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.operators.sifting import split_by_candidate_keys
from voltatlas.operators.sizing import is_small, materialize_if_large

# This many materialized keys take only a few megabytes, which Spark can broadcast directly.
_MAX_BROADCAST_KEYS = 200_000


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Nulls sort lowest; ties break arbitrarily."""
    max_row = F.expr(
        f"max_by(struct(* EXCEPT ({', '.join(keys)})), struct({', '.join(order_by)})) AS _row"
    )
    return df.groupBy(*keys).agg(max_row).select(*keys, "_row.*")


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key, using null-safe equality."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per group and join them back to each row."""
    return join_lookup(
        df, materialize_if_large(df.groupBy(*keys).agg(*aggregates)), keys
    )


def upsert_by_key(
    store: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` into ``store``, replacing all rows of each key; return merged rows and per-key outcomes.

    Columns are merged by name. A stored key containing a null is never replaced. See `with_upsert_outcome`.
    """
    keys = list(keys)
    incoming = materialize_if_large(incoming)
    incoming_keys = materialize_if_large(incoming.select(*keys).distinct())
    unchanged_df = _anti_join_keys(store, incoming_keys)
    matched_keys = store.select(*keys).join(incoming_keys, keys, "left_semi").distinct()
    outcomes = incoming_keys.join(
        matched_keys.withColumn("outcome", F.lit("updated")), keys, "left"
    )
    return unchanged_df.unionByName(
        incoming, allowMissingColumns=True
    ), outcomes.fillna({"outcome": "inserted"})


def with_upsert_outcome(merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``outcome`` ('kept', 'updated' or 'inserted') to the rows returned by `upsert_by_key`."""
    keys = outcomes.drop("outcome").columns
    # `join_lookup` reshuffles, so a skewed join is split without materializing outcomes that may never be read.
    non_null_key_outcomes = outcomes.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    return join_lookup(merged, non_null_key_outcomes, keys).fillna({"outcome": "kept"})


def _anti_join_keys(store: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``store`` that match none of ``excluded_keys``, with minimal shuffling."""

    def anti_join(df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"stored.{key}") == F.col(f"unwanted.{key}")
            for key in excluded_keys.columns
        ]
        return df.alias("stored").join(
            excluded_keys.alias("unwanted"), join_condition, "left_anti"
        )

    if (
        is_small(store)
        or is_small(excluded_keys)
        or excluded_keys.count() <= _MAX_BROADCAST_KEYS
    ):
        return anti_join(store)
    candidate_df, unmatched_df = split_by_candidate_keys(
        store, excluded_keys, excluded_keys.columns
    )
    return unmatched_df.union(anti_join(candidate_df))
