"""Incrementally refresh the gold layer, rebuilding only the states whose input has changed.

Every gold row depends on the input of a single state, plus any station states that are substrings of its name.
Each state's input is hashed into a digest that is independent of row order. A refresh compares these digests
with the previously recorded ones, so it doesn't matter which job changed silver, or how many did. The gold
datasets are partitioned by state, and only the partitions of affected states are overwritten.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.operators.containment import containment_join
from voltatlas.operators.keyed import get_max_row_per_key, join_lookup
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.deliveries.revisions import registration_revision_upsert
from voltatlas.plans.deliveries.stations import station_site_upsert
from voltatlas.plans.gold import market
from voltatlas.plans.gold.stage import (
    GOLD_CITIES,
    GOLD_INFERENCE,
    GOLD_TABLES,
    GOLD_TRAINING,
)
from voltatlas.plans.silver.loads import update_city_totals
from voltatlas.plans.silver.tables import SILVER_REGISTRATIONS, SILVER_STATIONS
from voltatlas.sources.tables import read_table, read_table_with_merged_schema
from voltatlas.storage.catalog import Table, publish
from voltatlas.storage.datasets import Dataset, all_or_nothing
from voltatlas.storage.scratch import cleaned_up, materialize, new_scratch_path

# One run for deliveries received in the first half of the year, then one for all deliveries.
DELIVERY_RUNS = (datetime(2026, 7, 1, tzinfo=UTC), None)

_STATE_KEY = "state_key"
_TABLES_BY_STATE = [
    replace(table, partition_by=(_STATE_KEY,), hides_partitions=True)
    for table in GOLD_TABLES
]
_REGISTRATIONS = "registrations"
_CITY_TOTALS = "city_totals"
_DIGEST_TERMS = ("_rows", "_hash_1", "_hash_2")


def get_state_change_log(
    spark: SparkSession, gold_dir: str, seal: str | None = None
) -> Dataset:
    """Return the change log: the new ``digest`` per ``run_no``, ``input`` and changed ``state`` (null if deleted)."""
    return Dataset(spark, f"{gold_dir}/state_changes", seal=seal)


@cleaned_up()
def refresh_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> int:
    """Refresh gold from the silver datasets and publish it. Returns the zero-based run number.

    The three datasets and the change log are committed atomically, so an interrupted run is safe to retry.
    """
    registrations = read_table(spark, silver_dir, "registrations").drop("sl_no")
    cities = update_city_totals(spark, silver_dir)
    with all_or_nothing(spark, gold_dir) as seal:
        change_log = get_state_change_log(spark, gold_dir, seal)
        run_no = change_log.last_batch() + 1 if change_log.exists() else 0
        states = materialize(
            market.state_summaries(
                _with_digest_terms(registrations), summed=_DIGEST_TERMS
            )
        )
        digests = _compute_digests(states, _REGISTRATIONS).union(
            _compute_digests(_with_digest_terms(cities), _CITY_TOTALS)
        )
        changes = materialize(
            _diff_digests(digests, _read_latest_changes(change_log))
            if change_log.exists()
            else digests
        )
        datasets = [table.dataset(spark, gold_dir, seal) for table in _TABLES_BY_STATE]
        if all(
            dataset.exists() and _STATE_KEY in dataset.contents().schema.names
            for dataset in datasets
        ):
            all_changes = changes.unionByName(change_log.read().drop("run_no"))
            affected = _find_affected_states(
                changes.withColumn("run_no", F.lit(run_no)), all_changes
            )
            # Safe to collect: one key per overwritten partition, and the datasets list their partitions anyway.
            partition_keys = dict(
                affected.groupBy("table_name")
                .agg(F.collect_set(_build_partition_key(F.col("table_name"))))
                .collect()
            )
        else:
            partition_keys = None
        _rebuild_partitions(registrations, states, cities, datasets, partition_keys)
        change_log.append(changes.withColumn("run_no", F.lit(run_no)), run_no)
    publish(spark, gold_dir, _TABLES_BY_STATE)
    return run_no


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    base_dir: str | None = None,
    runs: Sequence[datetime | None] = DELIVERY_RUNS,
) -> DataFrame:
    """Upsert new deliveries into the store, and rebuild gold rows for the affected states only.

    The store under ``base_dir`` is initialised from the tables in ``data_dir`` if it doesn't exist yet. Each entry
    of ``runs`` upserts the deliveries received before that time, or all deliveries if None. Returns the rows of
    the three published tables, each tagged with the last run that changed its input.
    """
    base_dir = base_dir or new_scratch_path(spark, "refresh")
    silver_dir = f"{base_dir}/silver"
    gold_dir = f"{base_dir}/gold"

    def init_store(table: Table) -> None:
        if not (store := table.dataset(spark, silver_dir)).exists():
            store.replace(read_table_with_merged_schema(spark, data_dir, table.folder))

    if not get_state_change_log(spark, gold_dir).exists():
        run_concurrently(
            spark,
            partial(init_store, SILVER_REGISTRATIONS),
            partial(init_store, SILVER_STATIONS),
        )
        refresh_gold(spark, silver_dir, gold_dir)
    for received_before in runs:
        upserts = (registration_revision_upsert, station_site_upsert)
        run_concurrently(
            spark,
            *[
                partial(upsert, spark, data_dir, silver_dir, received_before)
                for upsert in upserts
            ],
        )
        refresh_gold(spark, silver_dir, gold_dir)

    tables = (
        spark.table(table.name).withColumn("table_name", F.lit(table.name))
        for table in GOLD_TABLES
    )
    gold_rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    changes = get_state_change_log(spark, gold_dir).read()
    with_run_no = join_lookup(
        gold_rows,
        materialize(_find_affected_states(changes, changes)),
        ["table_name", "state"],
    )
    return with_run_no.selectExpr(
        "table_name", "run_no AS changed_run", "* EXCEPT (table_name, run_no)"
    )


def _build_partition_key(table_name: Column) -> Column:
    """Hash the state into a partition key, since a state can be null, empty or too long for a file name.

    States that differ only in case, or after a '_', can share an office's encoding, so they are rebuilt together.
    """
    state_prefix = F.substring_index(F.lower("state"), "_", 1)
    return F.xxhash64(
        F.when(table_name == GOLD_CITIES.name, F.col("state")).otherwise(state_prefix)
    )


def _with_digest_terms(df: DataFrame) -> DataFrame:
    """Add each row's contribution to its state's digest: a count of 1 and two hashes."""
    row_json = F.to_json(F.struct(*df.columns))
    hashes = (F.xxhash64(F.lit(seed), row_json).cast("decimal(38)") for seed in (1, 2))
    return df.withColumns(dict(zip(_DIGEST_TERMS, (F.lit(1), *hashes), strict=True)))


def _compute_digests(terms: DataFrame, input_name: str) -> DataFrame:
    """Compute each state's digest (row count and two hash sums) from row-level or pre-aggregated ``terms``."""
    digests = terms.groupBy("state").agg(
        F.concat_ws(" ", *map(F.sum, _DIGEST_TERMS)).alias("digest")
    )
    return digests.select(F.lit(input_name).alias("input"), "state", "digest")


def _read_latest_changes(change_log: Dataset) -> DataFrame:
    return get_max_row_per_key(change_log.read(), ["input", "state"], ["run_no"])


def _diff_digests(current: DataFrame, previous: DataFrame) -> DataFrame:
    combined = current.unionByName(
        previous.withColumnRenamed("digest", "earlier"), allowMissingColumns=True
    )
    paired = combined.groupBy("input", "state").agg(
        F.max("digest").alias("digest"), F.max("earlier").alias("earlier")
    )
    return paired.filter("digest IS DISTINCT FROM earlier").drop("earlier")


def _find_affected_states(changes: DataFrame, all_changes: DataFrame) -> DataFrame:
    """Return each ``table_name`` and ``state`` affected by ``changes``, with the latest ``run_no`` affecting it."""
    is_registrations = F.col("input") == _REGISTRATIONS
    office_states = all_changes.filter(is_registrations).select("state").distinct()
    station_changes = changes.filter(~is_registrations).select(
        F.col("state").alias("station_state"), "run_no"
    )
    matched_states = containment_join(
        office_states, station_changes, [("state", "station_state")], "inner"
    )
    tables = F.when(is_registrations, F.lit([GOLD_TRAINING.name, GOLD_INFERENCE.name]))
    affected = [
        (F.explode(tables.otherwise(F.lit([GOLD_CITIES.name]))), changes),
        (F.lit(GOLD_INFERENCE.name), matched_states),
    ]
    affected_dfs = (
        states.select(table.alias("table_name"), "state", "run_no")
        for table, states in affected
    )
    return (
        reduce(DataFrame.union, affected_dfs)
        .groupBy("table_name", "state")
        .agg(F.max("run_no").alias("run_no"))
    )


def _rebuild_partitions(
    registrations: DataFrame,
    states: DataFrame,
    cities: DataFrame,
    datasets: list[Dataset],
    partition_keys: dict[str, list[int]] | None,
) -> None:
    """Overwrite each table's partitions listed in ``partition_keys``, or the full tables if it is None."""

    def filter_affected(df: DataFrame, table: Table) -> DataFrame:
        return (
            df
            if partition_keys is None
            else df.filter(
                _build_partition_key(F.lit(table.name)).isin(
                    partition_keys.get(table.name, [])
                )
            )
        )

    def write(table: Table, dataset: Dataset) -> None:
        if partition_keys is not None and table.name not in partition_keys:
            return
        df = (
            builders[table]()
            .withColumn(_STATE_KEY, _build_partition_key(F.lit(table.name)))
            .hint("rebalance", _STATE_KEY)
        )
        if partition_keys is None:
            dataset.replace(df)
        else:
            dataset.replace_partitions(df, emptied=partition_keys[table.name])

    if partition_keys == {}:
        return
    # The training table's affected states are a subset of the inference table's.
    registrations, states = (
        filter_affected(df, GOLD_INFERENCE) for df in (registrations, states)
    )
    features = materialize_if_large(
        market.market_features(registrations, states=states)
    )
    builders = {
        GOLD_TRAINING: lambda: market.market_training(
            filter_affected(features, GOLD_TRAINING)
        ),
        GOLD_INFERENCE: lambda: market.market_inference(
            features, market.district_totals(cities)
        ),
        GOLD_CITIES: lambda: market.city_allocation(
            filter_affected(cities, GOLD_CITIES)
        ),
    }
    run_concurrently(
        cities.sparkSession,
        *[partial(write, *pair) for pair in zip(GOLD_TABLES, datasets, strict=True)],
    )
