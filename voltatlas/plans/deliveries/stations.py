"""Cast and validate delivered station rows, and upsert them into the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.domain import COORDINATE_COLUMNS, STATION_CITY_KEY
from voltatlas.operators.copies import deduplicate_by_key
from voltatlas.operators.keyed import (
    upsert_by_key,
    with_group_aggregates,
    with_upsert_outcome,
)
from voltatlas.operators.sifting import split_by_candidate_keys
from voltatlas.operators.sizing import is_small, materialize_if_large
from voltatlas.plans.silver.cleaning import (
    STATION_COLUMNS,
    build_station_casts,
    cast_station_columns,
)
from voltatlas.plans.silver.tables import SILVER_STATIONS
from voltatlas.sources.tables import (
    read_deliveries,
    read_table,
    read_table_with_merged_schema,
)
from voltatlas.storage.datasets import Dataset
from voltatlas.storage.scratch import materialize, new_scratch_path

# Maps each rejection reason to its failure predicate on the ``typed`` struct.
QUALITY_CHECKS = {
    "no_state": "coalesce(typed.state, '') = ''",
    "no_district": "coalesce(typed.district_v1, '') = ''",
    "no_position": "typed.lat = 0 OR typed.lon = 0",
    "position_out_of_range": "abs(typed.lat) > 90 OR abs(typed.lon) > 180",
    "no_connectors": "typed.total_connector <= 0",
}

_SITE_KEY = ("operators", "lat", "lon")
_HAS_SITE_KEY = "operators IS NOT NULL AND lat != 0 AND lon != 0"
_REPORTED_COLUMNS = (
    "operators",
    *STATION_CITY_KEY,
    *COORDINATE_COLUMNS,
    "chargers_type",
    "total_connector",
)


def deduplicate_by_row_id(df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``row_id``. Redelivered rows are assumed to be unchanged."""
    return deduplicate_by_key(df, "row_id")


def split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with typed values, and rejected rows with raw values and a ``problems`` array."""
    typed_struct = F.struct(
        *[cast_expr.alias(name) for name, cast_expr in build_station_casts().items()]
    )
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in QUALITY_CHECKS.items()
    )
    typed_df = df.withColumn("typed", typed_struct)
    is_invalid = " OR ".join(QUALITY_CHECKS.values())
    valid_df = typed_df.filter(f"NOT ({is_invalid})").select(
        "row_id",
        "source_file",
        "exported_at",
        "received_at",
        *[f"typed.{name}" for name in STATION_COLUMNS],
    )
    return valid_df, typed_df.filter(is_invalid).selectExpr(
        *df.columns, f"array_compact(array({problems_sql})) AS problems"
    )


def get_intake_datasets(
    spark: SparkSession, output_dir: str, seal: str | None = None
) -> list[Dataset]:
    """Return the accepted and quarantine datasets that store the output of `split_valid_and_rejected`."""
    return [
        Dataset(spark, f"{output_dir}/stations_{name}", seal=seal)
        for name in ("accepted", "quarantine")
    ]


def station_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, normalise and deduplicate delivered station rows."""
    return deduplicate_by_row_id(
        cast_station_columns(read_table(spark, data_dir, "station_rows"), "row_id")
    )


def station_rows_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each delivered station row to the accepted or quarantine table, and report every failed check."""
    deduplicated = materialize_if_large(
        deduplicate_by_row_id(read_table(spark, data_dir, "station_rows"))
    )
    valid_df, rejected_df = split_valid_and_rejected(deduplicated)
    accepted, quarantine = get_intake_datasets(
        spark, output_dir or new_scratch_path(spark, "deliveries")
    )
    _, quarantined = run_concurrently(
        spark,
        lambda: accepted.replace(valid_df),
        lambda: quarantine.replace(rejected_df),
    )
    return quarantined.select(
        "row_id", F.explode("problems").alias("problem"), "source_file"
    )


def station_site_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    received_before: datetime | None = None,
) -> DataFrame:
    """Upsert station listings into the store, replacing all of a site's chargers with its latest listing.

    A site is keyed by operator and coordinates. The store in ``store_dir`` is initialised from the ``stations``
    table if it doesn't exist yet. Incoming rows without a site key are quarantined in ``stations_without_site``.
    """
    store_dir = store_dir or new_scratch_path(spark, "store")
    store = SILVER_STATIONS.dataset(spark, store_dir)
    existing = (
        store.read(with_origin=True)
        if store.exists()
        else read_table_with_merged_schema(spark, data_dir, "stations")
    )
    raw_rows = read_deliveries(spark, data_dir, "station_rows", received_before)
    incoming = materialize_if_large(
        deduplicate_by_row_id(
            cast_station_columns(raw_rows, "row_id", "source_file", "exported_at")
        )
    )

    def upsert_sites() -> DataFrame:
        latest_listings = _get_latest_listings(incoming.filter(_HAS_SITE_KEY)).select(
            *STATION_COLUMNS
        )
        merged, outcomes = upsert_by_key(existing, latest_listings, _SITE_KEY)
        return with_upsert_outcome(
            store.replace(merged).select(*_REPORTED_COLUMNS), outcomes
        )

    def quarantine_incomplete_keys() -> None:
        Dataset(spark, f"{store_dir}/stations_without_site").replace(
            incoming.filter(f"NOT ({_HAS_SITE_KEY})")
        )

    report, _ = run_concurrently(spark, upsert_sites, quarantine_incomplete_keys)
    return report


def _get_latest_listings(chargers: DataFrame) -> DataFrame:
    """Return the chargers from each site's latest export, avoiding a shuffle for sites listed only once."""

    def filter_latest_export(df: DataFrame) -> DataFrame:
        with_latest_export = with_group_aggregates(
            df, _SITE_KEY, F.max("exported_at").alias("newest")
        )
        return with_latest_export.filter("exported_at = newest").drop("newest")

    if is_small(chargers):
        return filter_latest_export(chargers)
    sites = chargers.groupBy(*_SITE_KEY).agg(
        (F.min("exported_at") < F.max("exported_at")).alias("is_relisted")
    )
    relisted_candidates, listed_once = split_by_candidate_keys(
        chargers, materialize(sites.filter("is_relisted")), _SITE_KEY
    )
    return listed_once.filter("exported_at IS NOT NULL").union(
        filter_latest_export(relisted_candidates)
    )
